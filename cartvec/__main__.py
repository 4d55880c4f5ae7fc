"""``python -m cartvec``: the command line of :mod:`cartvec.cli`."""

import sys

from cartvec.cli import main

main(sys.argv[1:])

"""Connector settings and the topic archive round trip."""

import datetime
import glob
import os
import time

from cartvec.functions.json import encode
from cartvec.sources.s3 import s3a_settings


def test_s3a_settings_take_credentials_from_providers():
    conf = s3a_settings(region="us-east-2")
    assert conf["spark.hadoop.fs.s3a.endpoint.region"] == "us-east-2"
    assert "provider" in conf["spark.hadoop.fs.s3a.aws.credentials.provider"].lower()
    assert not any("secret" in key or "access.key" in key for key in conf)

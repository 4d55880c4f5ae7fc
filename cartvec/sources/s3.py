"""Settings for reading and writing tables and models on Amazon S3 through Hadoop's S3A file system.

Any path or URI taken by this package may be ``s3a://bucket/key``.  Credentials
are not passed here: S3A takes them from Hadoop's provider chain (environment,
instance or container role, web identity), so no secret ends up in code or in
the Spark configuration.  The ``hadoop-aws`` package matching the running
Hadoop version must be on the classpath.
"""

from __future__ import annotations

PROVIDERS = ",".join(
    [
        "software.amazon.awssdk.auth.credentials.EnvironmentVariableCredentialsProvider",
        "software.amazon.awssdk.auth.credentials.WebIdentityTokenFileCredentialsProvider",
        "software.amazon.awssdk.auth.credentials.InstanceProfileCredentialsProvider",
    ]
)


def s3a_settings(region: str | None = None, endpoint: str | None = None, providers: str = PROVIDERS) -> dict[str, str]:
    """Spark configuration entries for S3A, to pass to ``build_session(conf=...)``."""
    conf = {
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
        "spark.hadoop.fs.s3a.aws.credentials.provider": providers,
        "spark.hadoop.fs.s3a.fast.upload": "true",
        # Committers that never rename in the object store, so job output appears atomically.
        "spark.hadoop.fs.s3a.committer.name": "magic",
        "spark.hadoop.fs.s3a.committer.magic.enabled": "true",
    }
    if region:
        conf["spark.hadoop.fs.s3a.endpoint.region"] = region
    if endpoint:
        conf["spark.hadoop.fs.s3a.endpoint"] = endpoint
    return conf

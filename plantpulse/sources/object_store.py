"""Settings that point Spark's S3A file system at an S3-compatible object store.

With these set, every reader and writer in the library accepts ``s3a://``
paths (the archive root, the store root, the checkpoint root).
"""

from __future__ import annotations


def object_store_options(endpoint: str, access_key: str | None = None, secret_key: str | None = None,
                         path_style: bool = True, ssl: bool = False) -> dict[str, str]:
    """Session settings for an S3-compatible endpoint; credentials are never defaulted."""
    opts = {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
        "spark.hadoop.fs.s3a.connection.ssl.enabled": str(ssl).lower(),
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
    }
    if access_key is not None:
        opts["spark.hadoop.fs.s3a.access.key"] = access_key
    if secret_key is not None:
        opts["spark.hadoop.fs.s3a.secret.key"] = secret_key
    return opts


def bucket_path(bucket: str, *parts: str) -> str:
    """``s3a://bucket/part/...`` for a key prefix in a bucket."""
    tail = "/".join(p.strip("/") for p in parts if p)
    return f"s3a://{bucket}/{tail}" if tail else f"s3a://{bucket}"

"""Plain-Python helpers for comparing operators with brute force."""

import hashlib
import os
import string

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def documents(spark, rows, extra=False):
    """``rows`` of (doc_id, text) as a documents table; ``extra`` adds columns whose names operators might use."""
    if not extra:
        return spark.createDataFrame(rows, "doc_id long, text string")
    names = ["key", "doc", "version", "pos", "n", "id", "hits", "_digest", "_row", "row", "part", "listed"]
    schema = ", ".join(["doc_id long", "text string", *(f"{name} long" for name in names)])
    return spark.createDataFrame([(i, t, *range(len(names))) for i, t in rows], schema)


def folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def texts(spark, name):
    rows = spark.read.parquet(f"{folder(name)}/documents.parquet").select("doc_id", "text").collect()
    return [(r.doc_id, r.text) for r in rows]

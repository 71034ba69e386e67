import random

import pyarrow as pa

from farebox.llm.encoding import arrow_path
from farebox.llm.secrets import KINDS, linked_spans, sure_spans
from farebox.llm.words import words_of


def test_words_of_odd_texts():
    texts = ["a b  C\td", None, "", "x" * 5000 + " y", " "]
    words = words_of(pa.array(texts))
    assert [len(words.of(i)) for i in range(len(texts))] == [4, 0, 0, 2, 0]


def test_secret_spans():
    # The value is made up for the test.
    assert sure_spans("token = abcdefghijklmn") == [(0, 0, 22)]
    assert sure_spans("token=short") == []


def test_linked_spans_of_settings():
    # All names and values are made up for the test.
    def found(text):
        return [(KINDS[kind], text[start:end]) for start, kind, end in sorted(linked_spans(text, sure_spans(text)))]

    key = "aB3dE6gH9jK2mN5pQ8sT1v"
    assert found("DB_HOST=db.example\nDB_USER=robin\nDB_PASSWORD=hunt&r2") == [("endpoint", "HOST=db.example"), ("login", "USER=robin"), ("value", "PASSWORD=hunt&r2")]
    assert found(f"MYSQL_USER: robin {key}") == [("login", "USER: robin"), ("key", key)]
    assert found(f"aws_access_key_id = ASIAMADEUP\naws_secret_access_key = {key}") == [("login", "access_key_id = ASIAMADEUP"), ("key", key)]
    assert found("password=hunter2") == found(f"aws_secret_access_key = {key}") == found("DB_USER=robin") == []


def test_token_files_go_where_spark_writes():
    paths = ["s3a://bucket/a b/x", "s3n://bucket/x", "s3://bucket/x", "dbfs:/run/x", "dbfs:///run/x", "file:/tmp/x", "/tmp/a:b", "hdfs://name/x"]
    wanted = ["s3://bucket/a b/x", "s3://bucket/x", "s3://bucket/x", "/dbfs/run/x", "/dbfs/run/x", "file:/tmp/x", "/tmp/a:b", "hdfs://name/x"]
    assert [arrow_path(p) for p in paths] == wanted

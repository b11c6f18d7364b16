"""Text files as numbered lines, and the archive load as a stream of files; all lines are made up for the tests."""

import json
from quoteflow.sources.text import read_text_lines


def test_lines_of_a_file_read_by_many_tasks(spark, tmp_path):
    texts = {"a.txt": "".join(f"line {i} é🙂\r\n" if i % 7 else "\n" for i in range(3000)), "b.txt": "x\n\n\n", "c.txt": "", "d.txt": "\n", "e.txt": "no end"}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    expected = {(name, i, line) for name, text in texts.items() for i, line in enumerate(text.removesuffix("\n").split("\n") if text else [], 1)}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size, tasks in ((before, 1), ("1000", 40)):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() >= tasks
            lines = read_text_lines(spark, str(tmp_path))
            got = [(r["file_name"].rsplit("/", 1)[1], r["line_no"], r["line"]) for r in lines.collect()]
            assert len(got) == len(expected) and set(got) == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def quote(token, usd=None):
    return json.dumps({"web_time": "2026-03-01 10:00:03", "token_symbol": token} | ({} if usd is None else {"coin2usd": usd}))

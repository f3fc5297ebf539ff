"""Landing-folder reader: one row per line of each file, CRs kept."""

from flowlab.plans import streams
from flowlab.sources.topic import folder_lines, landing_records


def _write(folder, name, text):
    (folder / name).write_bytes(text.encode("utf-8"))


def test_folder_lines_batch_and_stream(spark, tmp_path):
    src = tmp_path / "landing"
    src.mkdir()
    # capture files made up for the test: one with a header and CRLF endings, one plain
    _write(src, "a.csv", "duration,protocol_type\r\n0,tcp,http\r\n1,udp,dns\r\n")
    _write(src, "b.csv", "2,icmp,ecr_i\n\n3,tcp,smtp")
    _write(src, "empty.csv", "")
    def lines(frame):
        return sorted((r["file_path"].rsplit("/", 1)[-1], r["line"]) for r in frame.collect())

    batch = lines(folder_lines(spark, str(src), streaming=False))
    assert batch == [("a.csv", "0,tcp,http\r"), ("a.csv", "1,udp,dns\r"), ("a.csv", "duration,protocol_type\r"),
                     ("b.csv", ""), ("b.csv", "2,icmp,ecr_i"), ("b.csv", "3,tcp,smtp")]
    values = {r["value"] for r in landing_records(folder_lines(spark, str(src), streaming=False)).collect()}
    assert "0,tcp,http" in values and "" in values
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    stream = folder_lines(spark, str(src), streaming=True, max_files_per_trigger=1)
    streams.run_to_end(stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", ck))
    assert lines(spark.read.parquet(out)) == batch


def test_large_files_are_split_over_tasks(spark, tmp_path):
    # capture lines made up for the test
    expected = [f"{i},tcp,http" for i in range(20_000)]
    _write(tmp_path, "large.csv", "\n".join(expected))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        frame = folder_lines(spark, str(tmp_path), streaming=False)
        assert frame.rdd.getNumPartitions() > 1
        assert sorted(r["line"] for r in frame.collect()) == sorted(expected)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)

"""Landing folders in which files are written again."""
import os

from flowlab.streaming.folder_versions import follow_folder


def test_each_version_of_a_file_is_read_whole_and_once(spark, tmp_path):
    folder, work, out = tmp_path / "landing", str(tmp_path / "work"), str(tmp_path / "out")
    folder.mkdir()

    def write(name: str, text: str, mtime: int) -> None:
        (folder / name).write_text(text)
        os.utime(folder / name, (mtime, mtime))

    def read() -> list:
        follow_folder(spark, str(folder), work, lambda lines, batch: lines.write.mode("overwrite").parquet(f"{out}/n={batch}"))
        rows = spark.read.parquet(out).collect()
        return sorted((os.path.basename(r.file_path), int(r.file_mtime.timestamp()), r.line) for r in rows)

    write("a.csv", "1\n2\n", 1_000)
    write("b [x]+1.csv", "7\r\n", 1_000)
    write(".hidden", "no\n", 1_000)
    write("_unfinished", "no\n", 1_000)
    first = read()
    assert [r[1:] for r in first] == [(1_000, "1"), (1_000, "2"), (1_000, "7\r")]
    assert read() == first  # a restart reads nothing again
    write("a.csv", "1\n2\n3\n", 2_000)  # written again with a line more
    write("c.csv", "9\n", 500)  # moved in with an older time
    assert [r for r in read() if r not in first] == [("a.csv", 2_000, "1"), ("a.csv", 2_000, "2"), ("a.csv", 2_000, "3"),
                                                     ("c.csv", 500, "9")]
    (folder / "c.csv").unlink()
    assert len(read()) == 7

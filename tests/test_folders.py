import os

from corpusflow.plans.ingest import IngestSettings, ingest
from corpusflow.streaming.jobs import watch_folder

FILES = {"a.txt": b"one", "_b.txt": b"\xff\r\n", "with space.txt": b"", "c.TXT": b"no", ".d.txt": b"no", "e.txt.bak": b"no", "f\n.txt": b"x"}
MATCHING = {"a.txt", "_b.txt", "with space.txt", "f\n.txt"}


def write(folder, files):
    for name, content in files.items():
        (folder / name).write_bytes(content)


def test_watched_folder_reports_by_run(spark, tmp_path):
    folder, out = tmp_path / "inbox", str(tmp_path / "out")
    folder.mkdir()
    assert watch_folder(spark, str(folder), out).count() == 0
    for names in ({"a.txt": b"1", "b.txt": b""}, {"c.txt": b"3"}):
        write(folder, names)
        watch_folder(spark, str(folder), out)
    rows = watch_folder(spark, str(folder), out).orderBy("run", "path").collect()
    assert [(os.path.basename(r["path"]), bytes(r["content"])) for r in rows] == [("a.txt", b"1"), ("b.txt", b""), ("c.txt", b"3")]
    assert rows[0]["run"] == rows[1]["run"] < rows[2]["run"]

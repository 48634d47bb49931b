"""The command-line entry points run the jobs from paths."""

from tally.__main__ import main


def test_word_count_and_top_ads_from_paths(spark, tmp_path):
    texts = tmp_path / "texts"
    texts.mkdir()
    (texts / "a.txt").write_text("a b a\n")
    assert main(["word-count", str(texts), str(tmp_path / "pairs")]) == 0
    lines = sorted(r.value for r in spark.read.text(str(tmp_path / "pairs")).collect())
    assert lines == ["(a,2)", "(b,1)"]

    logs = tmp_path / "logs"
    logs.mkdir()
    (logs / "h00.log").write_text("1 p1 c u 7\n2 p1 c u 7\n3 p1 c u 5\nshort line\n")
    assert main(["top-ads", str(logs), "--skip", "--output", str(tmp_path / "top")]) == 0
    got = sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / "top")).collect())
    assert got == [("p1", "5", 1, 2), ("p1", "7", 2, 1)]
    assert main(["ingest-clicks", str(logs), str(tmp_path / "ingest")]) == 0
    assert spark.read.parquet(str(tmp_path / "ingest")).where("status = 'bad'").count() == 1

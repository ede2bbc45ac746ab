from collections import defaultdict
from pathlib import Path

from iophase.cli import main
from iophase.plans import distributions, usage
from iophase.sources import tables
from iophase.sources.requests import parse_requests
from iophase.sources.text import load_trace_files, read_pattern_names, read_trace_lines


def test_lines_of_files_in_several_splits_are_numbered(spark, tmp_path):
    # Made-up trace lines, in files much larger than a split.
    texts = {"a.csv": [f"{i};{i + 5};5;0,1;2;7;1;3;1" for i in range(4000)],
             "b.csv": ["start;end;duration;phases;nphases;jobs;njobs;days;ndays", "", "..."]}
    folder = tmp_path / "raw"
    folder.mkdir()
    for name, lines in texts.items():
        (folder / name).write_text("\n".join(lines) + "\n")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        assert read_trace_lines(spark, str(folder)).rdd.getNumPartitions() > 1
        got = {(r["file"], r["line_no"]): r["line"]
               for r in read_trace_lines(spark, str(folder)).collect()}
        assert main(["ingest", "--text", str(folder), "--out", f"{tmp_path}/loaded"]) == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert got == {(f, i): line for f, lines in texts.items() for i, line in enumerate(lines, 1)}
    assert spark.read.parquet(f"{tmp_path}/loaded/phases").count() == 4000
    assert len(list((tmp_path / "loaded/phases").glob("*.parquet"))) == 1


def test_line_ends_and_file_names(spark, tmp_path):
    # Made-up lines; a line ends at a line feed, a carriage return, or both.
    names = ["site a/2031/x+%20 y.csv", "site a/ü/z=1.csv", "plain.csv"]
    for name in names:
        (tmp_path / "raw" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "raw" / name).write_bytes(b"one\r\ntwo\rthree\n\nfive" + b"\r\n" * 3)
    want = {(f, i): line for f in names
            for i, line in enumerate(["one", "two", "three", "", "five", "", ""], 1)}
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for split in (size, "5", "4"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", split)
            rows = read_trace_lines(spark, f"{tmp_path}/raw").collect()
            assert {(r.file, r.line_no): r.line for r in rows} == want and len(rows) == len(want)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    one = read_trace_lines(spark, f"{tmp_path}/raw/plain.csv")
    assert {r.file for r in one.collect()} == {"plain.csv"}


def write_files(spark, small_dir, folder):
    """The raw lines of the small trace as text files."""
    lines = defaultdict(list)
    for row in tables.phase_lines(spark, small_dir).orderBy("line_no").collect():
        lines[row.file].append(row.line)
    for name, own in lines.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes("".join(f"{line}\n" for line in own).encode())


def test_loading_stores_only_its_results(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw/a").write_text("start;end\n" + "".join(f"{i};0;1;1;1;-1;0;3;1\n" for i in range(99)))
    kept = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = set(kept.iterdir())
    load_trace_files(spark, f"{tmp_path}/raw", f"{tmp_path}/phases", f"{tmp_path}/quarantine")
    # The table of splits has one row for each.
    assert [p.name.rsplit("-", 1)[0] for p in set(kept.iterdir()) - before] == ["splits"]
    assert spark.read.parquet(f"{tmp_path}/phases").count() == 99


def test_analysis_answers_equal_their_questions(spark, small_dir, tmp_path):
    write_files(spark, small_dir, tmp_path / "raw")
    names = tables.patterns(spark, small_dir).collect()
    (tmp_path / "patterns.csv").write_text("id;name\n" + "".join(
        f"{r.pattern_id};{r.pattern_name}\n" for r in names))
    out = f"{tmp_path}/out"
    assert main(["analyse", "--text", f"{tmp_path}/raw", "--patterns", f"{tmp_path}/patterns.csv",
                 "--out", out]) == 0
    got = defaultdict(list)
    for row in spark.read.parquet(f"{out}/answers.parquet").collect():
        got[row.question].append(row.asDict())
    asked = {"q1a": distributions.busy_duration_summary, "q1b": distributions.idle_duration_summary,
             "q1c": distributions.solo_pattern_duration_summary,
             "q2": distributions.pattern_count_summary, "q3": distributions.job_count_summary,
             "q4a": distributions.job_time_summary, "q4b": usage.top_jobs, "q5": usage.idle_total,
             "q6": usage.pattern_totals}
    assert set(got) == set(asked)
    shares = {r.pattern_id: r for r in usage.pattern_shares(spark, out).collect()}
    for question, query in asked.items():
        want = []
        for row in query(spark, out).collect():
            row = row.asDict()
            if question == "q6" and row["pattern_id"] in shares:
                row |= shares[row["pattern_id"]].asDict()
            row["id"] = row.get("pattern_id", row.get("job_id"))
            want.append({c: row.get(c) for c in got[question][0]} | {"question": question})
        assert sorted(got[question], key=str) == sorted(want, key=str)
    assert main(["q5", "--data", out, "--out", f"{tmp_path}/q5"]) == 0
    assert main(["q7", "--index", f"{out}/combo_index", "--out", f"{tmp_path}/q7"]) == 0
    report = [r.value for r in spark.read.text(f"{out}/report").collect()]
    assert [r.value for r in spark.read.text(f"{tmp_path}/q5").collect()][0] in report


def test_pattern_names(spark, tmp_path):
    (tmp_path / "patterns.csv").write_text("id;name\n0;posix read\n1;stdio write, shared\n")
    got = read_pattern_names(spark, str(tmp_path / "patterns.csv")).collect()
    assert [tuple(r) for r in got] == [(0, "posix read"), (1, "stdio write, shared")]


def test_ids_of_any_length(spark):
    # Made-up requests.
    long = "9" * 40
    typed = [f"1,{long},2,3", f"{long},{long[:-1]}8,2,3", f"0{long},{long},2,3", "010,2,0,1"]
    rows = spark.createDataFrame(list(enumerate(typed)), "request_id long, pattern_ids string")
    got = {r.request_id: (r.status, r.combo_key) for r in parse_requests(rows).collect()}
    assert got == {0: ("ok", f"1p2p3p{long}"), 1: ("ok", f"2p3p{long[:-1]}8p{long}"),
                   2: ("repeated_id", None), 3: ("ok", "0p1p2p10")}

"""Round trips through the file formats, with awkward rows built by the tests."""

from __future__ import annotations

import datetime as dt

from moodflow.operators import lexicon as lx
from moodflow.operators import tweets as tw
from moodflow.sources import files, schemas, sinks

UTC = dt.timezone.utc

# Made-up archive rows: quotes, commas, line breaks, outer spaces, emoji, NULLs.
ARCHIVE_ROWS = [
    (1, "ann", 'Ann, "A"', dt.datetime(2022, 4, 5, 1, 2, 3, tzinfo=UTC), 1, 0, 'say "hi", ok\nnext line'),
    (2, "bob", None, dt.datetime(2022, 4, 6, 0, 0, 0, tzinfo=UTC), None, 2, "  outer spaces  "),
    (3, "cy", "Cy 📰", None, 0, 0, "carriage\r\nreturn"),
    (3, "cy", "Cy 📰", None, 0, 0, "carriage\r\nreturn"),
    (4, "di", "Di", dt.datetime(2022, 4, 7, 23, 59, 59, tzinfo=UTC), 5, 5, None),
    (5, "ed", "Ed", dt.datetime(2022, 4, 8, 12, 0, 0, tzinfo=UTC), 0, 0, "#starts with a hash"),
]


def test_archive_append_twice_reads_back_every_row_twice(spark, tmp_path):
    rows = spark.createDataFrame(ARCHIVE_ROWS, schemas.ARCHIVE)
    path = str(tmp_path / "archive")
    sinks.append_tweet_archive(rows, path)
    sinks.append_tweet_archive(rows, path)
    back = files.scan_tweet_archive(spark, path)
    assert back.count() == 2 * len(ARCHIVE_ROWS)
    assert back.exceptAll(rows.union(rows)).count() == 0
    assert rows.union(rows).exceptAll(back).count() == 0


def test_impossible_archive_time_reads_as_null_and_keeps_the_row(spark, tmp_path):
    path = tmp_path / "bad"
    path.mkdir()
    (path / "part.csv").write_text('9,zed,Zed,2022-04-31 25:61:00+00:00,0,0,text\n')
    back = files.scan_tweet_archive(spark, str(path)).collect()
    assert len(back) == 1 and back[0].created_at is None and back[0].text == "text"


def test_corpus_quotes_only_when_needed_and_reads_back(spark, tmp_path):
    values = ["plain", "", "a,b", 'say "x"', "cr\rhere", "lf\nhere", "  spaces  ", "#tag", "naïve ✓"]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "text string")
    path = str(tmp_path / "corpus")
    sinks.write_text_corpus(df, path)
    raw = "".join(p.read_text() for p in sorted((tmp_path / "corpus").glob("part-*")))
    assert '"a,b"\n' in raw and '"say ""x"""\n' in raw and '""\n' in raw
    assert "plain\n" in raw and "  spaces  \n" in raw and "#tag\n" in raw and '"#tag"' not in raw
    back = files.scan_csv_inferred(spark, path)
    got = sorted(r._c0 for r in back.collect() if r._c0 is not None)
    assert got == sorted(v for v in values if v)


def test_text_lines_strip_outer_white_space_and_keep_blank_lines(spark, tmp_path):
    path = tmp_path / "lines"
    path.mkdir()
    (path / "part.txt").write_text(' \t padded 　\n\n"quoted, kept"\n   \n', encoding="utf-8")
    got = [r.text for r in files.scan_text_lines(spark, str(path)).collect()]
    assert got == ["padded", "", '"quoted, kept"', ""]


def test_lexicon_file_line_numbers_and_override(spark, tmp_path):
    path = tmp_path / "lexicon.txt"
    path.write_text("good\t3\nbad\t-3\r\ngood\t1\n", encoding="utf-8")
    lines = files.read_lexicon_file(spark, str(path))
    assert [tuple(r) for r in lines.orderBy("line_no").collect()] == [(1, "good\t3"), (2, "bad\t-3"), (3, "good\t1")]
    assert {r.word: r.score for r in lx.load_lexicon(lines).collect()} == {"good": 1, "bad": -3}


def test_sentiment_counts_file_round_trip(spark, tmp_path):
    counts = spark.createDataFrame([("Positive", 3), ("Neutral", 0)], "sentiment string, n long")
    path = str(tmp_path / "counts")
    sinks.write_sentiment_counts(counts, path)
    files_written = list((tmp_path / "counts").glob("part-*"))
    assert len(files_written) == 1
    assert sorted(files_written[0].read_text().splitlines()) == ["Neutral\t0", "Positive\t3"]


def test_labelled_corpus_keeps_empty_and_null_apart(spark, tmp_path):
    rows = [("", "neutral"), (None, "negative"), ("a,b", "positive"), ('x\r\ny "q"', "neutral")]
    df = spark.createDataFrame(rows, "text string, polarity string")
    path = str(tmp_path / "labelled")
    sinks.write_labelled_corpus(df, path)
    back = sinks.read_labelled_corpus(spark, path)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_training_file_is_read_as_latin1(spark, tmp_path):
    path = tmp_path / "training"
    path.mkdir()
    # Made-up labelled rows; the text uses Latin-1 letters.
    (path / "part.csv").write_bytes('4,11,Sat May 15 00:43:45 UTC 2021,none,ann,"café, très bien"\n'
                                    ' 4,12,Sat May 15 00:43:46 UTC 2021,none,bob,naïve\n'.encode("latin-1"))
    rows = files.scan_training_file(spark, str(path)).orderBy("post_id").collect()
    assert [(r.code, r.post_id, r.text) for r in rows] == [("4", 11, "café, très bien"), (" 4", 12, "naïve")]


def test_decode_polarity_by_name_or_position(spark):
    # Made-up raw rows as a headerless CSV read would give them.
    raw = spark.createDataFrame([("0", "a"), ("4", "b"), (" 4", "c"), (None, "d"), ("4.0", "e")], "_c0 string, _c5 string")
    by_position = [r.polarity for r in tw.decode_polarity(raw, 0, keep=[1]).collect()]
    assert by_position == ["negative", "positive", "neutral", "neutral", "neutral"]

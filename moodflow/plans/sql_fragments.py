"""DuckDB SQL pieces that restate the lexicon rules independently of the Spark code.

The test suite composes these into restatements of the jobs over the same tables and
compares them with the Spark jobs.  DuckDB's regexes are RE2: no look-around, so
whole-word tests use explicit boundary groups instead.
"""

# White space as the tokenizer defines it (the 29 code points Python splits on).
WS = r"\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"


def clean_sql(text: str) -> str:
    """DuckDB expression for the cleaned text of a (non-NULL) text expression.

    DuckDB lower-cases U+0130 to a plain 'i' and every capital sigma to the
    medial form; Python and Java give 'i' plus a combining dot and use the final
    sigma at the end of a word, so those two letters are spelled out first.
    """
    out = text
    for pattern in (r"@[A-Za-z0-9_]+", r"#[A-Z0-9]+", r"RT : ", r"https?://[A-Za-z0-9./]+", r"&amp;"):
        out = f"regexp_replace({out}, '{pattern}', '', 'g')"
    out = f"replace({out}, chr(240) || chr(376) || chr(8482), '')"
    out = f"replace({out}, chr(10), ' ')"
    out = f"replace({out}, chr(304), 'i' || chr(775))"
    # A capital sigma that ends a word after a letter lower-cases to the final form.
    out = f"regexp_replace({out}, '(\\pL)\u03a3($|[^\\pL])', '\\1\u03c2\\2', 'g')"
    return f"lower({out})"


LEXICON_CTE = f"""
lex_parts AS (
    SELECT line_no, string_split(entry, chr(9)) AS parts FROM lexicon_lines
),
lexicon AS (
    SELECT parts[1] AS word,
           arg_max(CAST(regexp_replace(parts[2], '^[{WS}]+|[{WS}]+$', '', 'g') AS INTEGER), line_no) AS score
    FROM lex_parts GROUP BY parts[1]
),
flipped AS (
    SELECT word, CASE WHEN word IN ('not', 'no', 'never') THEN -score ELSE score END AS score
    FROM lexicon
),
matchable AS (
    SELECT word, score FROM flipped WHERE regexp_full_match(word, '#|#?[a-z_]+')
)"""


def scored_rows_cte(source: str, key_cols: str) -> str:
    """CTEs ``doc_clean``, ``doc_tokens`` and ``doc_scores`` for rows of ``source``.

    ``source`` must expose ``rid`` (unique per row) and ``text``; ``key_cols`` are
    extra columns of ``source`` carried to ``doc_scores``.
    """
    keys = f"{key_cols}, " if key_cols else ""
    carried = "".join(f"c.{k.strip()}, " for k in key_cols.split(",")) if key_cols else ""
    return f"""
doc_clean AS (
    SELECT rid, {keys}{clean_sql("coalesce(text, 'None')")} AS clean FROM {source}
),
doc_tokens AS (
    SELECT rid, unnest(regexp_extract_all(clean, '[^{WS}]+')) AS token FROM doc_clean
),
doc_words AS (
    SELECT t.rid, t.token, lower(regexp_extract(t.token, '^#?[a-zA-Z_]*')) AS word,
           coalesce(m.score, 0) AS score
    FROM doc_tokens t LEFT JOIN matchable m ON m.word = lower(regexp_extract(t.token, '^#?[a-zA-Z_]*'))
),
doc_sums AS (
    SELECT rid,
           CAST(sum(CASE WHEN score > 0 THEN score ELSE 0 END) AS BIGINT) AS pos,
           CAST(sum(CASE WHEN score < 0 THEN score ELSE 0 END) AS BIGINT) AS neg,
           CAST(count(*) AS BIGINT) AS n_tokens
    FROM doc_words GROUP BY rid
),
doc_scores AS (
    SELECT c.rid, {carried}
           coalesce(s.pos, 0) AS pos, coalesce(s.neg, 0) AS neg, coalesce(s.n_tokens, 0) AS n_tokens,
           CASE WHEN coalesce(s.pos, 0) + coalesce(s.neg, 0) > 0 THEN 'Positive'
                WHEN coalesce(s.pos, 0) + coalesce(s.neg, 0) < 0 THEN 'Negative'
                ELSE 'Neutral' END AS sentiment
    FROM doc_clean c LEFT JOIN doc_sums s ON s.rid = c.rid
)"""


def feed_rows_cte(extra: str = "") -> str:
    """``feed_rows``: every feed landing with a row number and flat attributes."""
    more = f", {extra}" if extra else ""
    return f"""
feed_rows AS (
    SELECT row_number() OVER () AS rid, id, fetched_at, "user".screen_name AS screen_name,
           created_at, lang{more}, text
    FROM tweet_feed
)"""


FEED_KEYS = "id, fetched_at, screen_name, created_at, lang"


def post_labels_cte(extra: str = "") -> str:
    """CTEs ending in ``post_labels``: each post's scores from its latest landing."""
    keys = FEED_KEYS + (f", {extra}" if extra else "")
    return f"""{LEXICON_CTE},
{feed_rows_cte(extra)},
{scored_rows_cte("feed_rows", keys)},
post_labels AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM doc_scores
    ) WHERE rn = 1
)"""


def utc_day_sql(ts: str) -> str:
    return f"CAST(timezone('UTC', {ts}) AS DATE)"


def latest_feed_cte() -> str:
    """``latest_feed``: the latest landing of every post, all feed columns."""
    return """
latest_feed AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM tweet_feed
    ) WHERE rn = 1
)"""


def words_sql(text: str) -> str:
    """DuckDB list of the non-empty normalized words of a text (NULL text as 'None')."""
    clean = clean_sql(f"coalesce({text}, 'None')")
    return (
        f"list_filter(list_transform(regexp_extract_all({clean}, '[^{WS}]+'), "
        f"lambda t: lower(regexp_extract(t, '^#?[a-zA-Z_]*'))), lambda w: w <> '')"
    )


def keyword_match_sql(text: str, terms_sql: str) -> str:
    """DuckDB test: ``text`` holds any of a list of terms as a whole word, ignoring case.

    ``terms_sql`` is a list expression of trimmed, non-empty terms; each term is
    quoted literally with RE2's \\Q...\\E.
    """
    return (
        f"coalesce(len(list_filter({terms_sql}, lambda t: "
        f"regexp_matches({text}, '(?i)(^|[^A-Za-z0-9_])\\Q' || t || '\\E($|[^A-Za-z0-9_])'))) > 0, false)"
    )


def trim_ws_sql(s: str) -> str:
    return f"regexp_replace({s}, '^[{WS}]+|[{WS}]+$', '', 'g')"


def bayes_model_cte(training_rows: str, smoothing: float = 1.0) -> str:
    """CTEs ending in ``nb_model`` (word, n_pos, n_neg, log_ratio, log_prior) trained on
    ``training_rows`` (columns text, polarity); neutral rows are dropped."""
    a = float(smoothing)
    return f"""
nb_rows AS (
    SELECT polarity = 'positive' AS is_pos,
           list_distinct(regexp_extract_all({clean_sql("coalesce(text, 'None')")}, '[a-z]+')) AS feats
    FROM {training_rows} WHERE polarity IN ('positive', 'negative')
),
nb_class AS (
    SELECT count(*) FILTER (WHERE is_pos) AS n_pos, count(*) FILTER (WHERE NOT is_pos) AS n_neg FROM nb_rows
),
nb_words AS (
    SELECT word, count(*) FILTER (WHERE is_pos) AS n_pos, count(*) FILTER (WHERE NOT is_pos) AS n_neg
    FROM (SELECT is_pos, unnest(feats) AS word FROM nb_rows) GROUP BY word
),
nb_totals AS (
    SELECT sum(n_pos) AS t_pos, sum(n_neg) AS t_neg, count(*) AS v FROM nb_words
),
nb_model AS (
    SELECT w.word, CAST(w.n_pos AS BIGINT) AS n_pos, CAST(w.n_neg AS BIGINT) AS n_neg,
           ln((w.n_pos + {a}) / (w.n_neg + {a})) + ln((t.t_neg + {a} * t.v) / (t.t_pos + {a} * t.v)) AS log_ratio,
           ln((c.n_pos + {a}) / (c.n_neg + {a})) AS log_prior
    FROM nb_words w, nb_totals t, nb_class c
)"""


def bayes_scores_cte(source: str, keys: str) -> str:
    """CTE ``nb_scores`` (keys, p_pos, sentiment) for rows of ``source`` (rid, keys, text)."""
    return f"""
nb_feats AS (
    SELECT rid, {keys},
           list_distinct(regexp_extract_all({clean_sql("coalesce(text, 'None')")}, '[a-z]+')) AS feats
    FROM {source}
),
nb_evidence AS (
    SELECT f.rid, coalesce(sum(m.log_ratio), 0) AS evidence
    FROM (SELECT rid, unnest(feats) AS word FROM nb_feats) f JOIN nb_model m ON m.word = f.word
    GROUP BY f.rid
),
nb_scores AS (
    SELECT f.rid, {", ".join("f." + k.strip() for k in keys.split(","))},
           1 / (1 + exp(-((SELECT any_value(log_prior) FROM nb_model) + coalesce(e.evidence, 0)))) AS p_pos
    FROM nb_feats f LEFT JOIN nb_evidence e ON e.rid = f.rid
)"""


NB_LABEL = "CASE WHEN p_pos >= 0.505 THEN 'Positive' WHEN p_pos <= 0.495 THEN 'Negative' ELSE 'Neutral' END"

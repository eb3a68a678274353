"""DuckDB reference queries for the text jobs, run against `text_lines`."""

TOKEN_OCCURRENCES = r"""
SELECT * FROM (SELECT file_name, unnest(regexp_split_to_array(line, '[ \t-\r]+')) AS word FROM text_lines)
WHERE word <> ''"""

WORD_OCCURRENCES = r"""
SELECT * FROM (SELECT file_name, unnest(regexp_split_to_array(lower(line), '[ \t-\r\p{P}]+')) AS word FROM text_lines)
WHERE word <> ''"""

LONG_WORD_OCCURRENCES = f"SELECT * FROM ({WORD_OCCURRENCES}) WHERE length(word) >= 5"

NON_BLANK_LINES = (
    r"SELECT file_name, line FROM text_lines WHERE regexp_matches(line, '[^ \t-\r]')"
)

_TOKEN_COUNTS = f"(SELECT word, count(*) AS n FROM ({TOKEN_OCCURRENCES}) GROUP BY word)"

WORD_COUNT = (
    f"SELECT row_number() OVER (ORDER BY word) AS pos, word, n FROM {_TOKEN_COUNTS}"
)

REPEATED_TOKENS = f"SELECT word, n FROM {_TOKEN_COUNTS} WHERE n >= 2"

WORD_COUNT_FILTERED = f"SELECT word, count(*) AS n FROM ({LONG_WORD_OCCURRENCES}) GROUP BY word HAVING n >= 11"

TOPK_WORDS = f"SELECT row_number() OVER (ORDER BY n DESC, word) AS pos, word, n FROM {_TOKEN_COUNTS} QUALIFY pos <= 10"

WORD_COUNT_STATS = f"""
SELECT (SELECT count(*) FROM text_lines) AS n_lines, coalesce(sum(n), 0)::BIGINT AS n_tokens,
       count(*) AS n_distinct, count(*) FILTER (n >= 2) AS n_output
FROM {_TOKEN_COUNTS}"""

TOP_WORDS_PER_FILE = f"""
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY count(*) DESC, word) AS pos, word, count(*) AS n
FROM ({LONG_WORD_OCCURRENCES}) GROUP BY file_name, word QUALIFY pos <= 10"""

"""Brute-force DuckDB SQL implementations of the ``queries`` reports, used as references in tests.

Columns that depend on a trained model are omitted.
"""

from string import ascii_lowercase, ascii_uppercase

_TEXT = "coalesce(text, '')"
_LOWER_CASE = f"translate({_TEXT}, '{ascii_uppercase}', '{ascii_lowercase}')"
_NOT_SPACE = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"


def _texts_sql(columns: str) -> str:
    """Build a CTE of the documents, with a surrogate key ``place`` to distinguish duplicates."""
    return f"""texts AS MATERIALIZED (
        SELECT row_number() OVER () AS place, doc_id, {columns} FROM documents)"""


def _word_windows_sql(n_words: int) -> str:
    """Build a query for the sliding window of up to ``n_words`` words starting at each word."""
    return f"""SELECT place, start, list(word) OVER (
            PARTITION BY place ORDER BY start ROWS BETWEEN CURRENT ROW AND {n_words - 1} FOLLOWING
        ) AS ahead
    FROM (SELECT place, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts)"""


def _span_report_sql(rules: dict[str, tuple[str, str]]) -> str:
    """Build a query that counts and hashes the matches satisfying each rule's condition."""
    spans_sql = " UNION ALL ".join(
        f"""SELECT place, {rank} AS rank, '{kind}' AS kind, stop - length(found) AS start, stop
        FROM (
            SELECT place, found, regexp_replace(found, '[^0-9]', '', 'g') AS digits,
                sum(length(gap) + length(found)) OVER (PARTITION BY place ORDER BY nth) AS stop
            FROM (
                SELECT place, unnest(matches) AS found, unnest(range(len(matches))) AS nth,
                    unnest(string_split_regex(text, $${pattern}$$)) AS gap
                FROM (SELECT *, regexp_extract_all(text, $${pattern}$$) AS matches FROM texts))
            WHERE found IS NOT NULL)
        WHERE {condition}"""
        for rank, (kind, (pattern, condition)) in enumerate(rules.items())
    )
    counts_sql = ", ".join(
        f"count(*) FILTER (kind = '{kind}') AS n_{kind}" for kind in rules
    )
    serialized_spans = (
        "string_agg(kind || ':' || start || ':' || stop, ',' ORDER BY start, rank)"
    )
    return f"""WITH {_texts_sql("text")}, spans AS ({spans_sql})
    SELECT doc_id, {counts_sql}, sha256(coalesce({serialized_spans}, '')) AS base_sha256
    FROM texts LEFT JOIN spans USING (place) GROUP BY place, doc_id"""


# Each byte is represented as two hex digits. Texts are split into overlapping chunks first to
# avoid rescanning a long text from the start for every window.
SUFFIX_ARRAY_DEDUP = f"""
WITH {_texts_sql(f"hex(encode({_TEXT})) AS digits, strlen({_TEXT}) AS n_bytes")},
stretches AS MATERIALIZED (
    SELECT place, skipped, substr(digits, 2 * skipped + 1, 2 * (500 + 199)) AS digits
    FROM (SELECT *, unnest(range(0, n_bytes, 500)) AS skipped FROM texts)),
repeats AS (
    SELECT place, skipped + shift AS start
    FROM (SELECT *, unnest(range(strlen(digits) // 2 - 199)) AS shift FROM stretches)
    QUALIFY count(*) OVER (PARTITION BY md5_number(substr(digits, 2 * shift + 1, 400))) > 1),
kept AS (
    SELECT place, start AS stop, lag(start + 200, 1, 0) OVER in_text AS reach
    FROM (FROM repeats UNION ALL SELECT place, n_bytes FROM texts)
    WINDOW in_text AS (PARTITION BY place ORDER BY start)
    QUALIFY reach = 0 OR start > reach)
SELECT doc_id, n_bytes, (n_bytes - sum(stop - reach))::BIGINT AS n_removed,
    count(*) FILTER (stop < n_bytes) AS n_spans,
    sha256(unhex(string_agg(substr(digits, 2 * reach + 1, 2 * (stop - reach)), '' ORDER BY stop)))
        AS kept_sha256
FROM texts JOIN kept USING (place) GROUP BY place, doc_id, n_bytes
"""

# DuckDB has no CRC-32 function, so the held-out ids are supplied as a table.
UNIGRAM_SCORES = f"""
WITH {_texts_sql("text, coalesce(doc_id IN (SELECT doc_id FROM held_out_ids), false) AS held_out")},
tokens AS (
    SELECT place, doc_id, held_out,
        unnest(list_append(regexp_extract_all({_LOWER_CASE}, {_NOT_SPACE}), '')) AS token
    FROM texts),
vocabulary AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
    (SELECT coalesce(sum(seen), 0)::BIGINT FROM vocabulary) AS train_tokens,
    sum(log10(coalesce(seen, 0) + 0.1))
        - count(*) * (SELECT log10(coalesce(sum(seen + 0.1), 0) + 0.1) FROM vocabulary)
        AS base_score
FROM tokens LEFT JOIN vocabulary USING (token) GROUP BY place, doc_id, held_out
"""

BENCHMARK_CONTAMINATION = f"""
WITH {_texts_sql(f"regexp_extract_all({_LOWER_CASE}, {_ALPHANUMERIC}) AS words")},
items AS (
    SELECT item_id, regexp_extract_all({_LOWER_CASE}, {_ALPHANUMERIC}) AS words,
        least(len(words), 10) AS size
    FROM benchmark WHERE size > 0),
wanted AS (
    SELECT item_id, words[start + 1 : start + size] AS phrase
    FROM (SELECT *, unnest(range(len(words) - size + 1)) AS start FROM items)),
offered AS (
    SELECT place, start, ahead[1 : size] AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM items)) AS size
        FROM ({_word_windows_sql(10)}))),
hits AS (
    SELECT place, item_id::VARCHAR AS item, unnest(range(start, start + len(phrase))) AS word
    FROM offered JOIN wanted USING (phrase))
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM (SELECT place, doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (place)
GROUP BY place, doc_id, n_words
"""

# Every ten hex digits of the SHA-1 digest encode to eight Base32 characters.
WARC_ROUND_TRIP = f"""
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digest,
        max(page_id) OVER (PARTITION BY payload) AS response
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        '{ascii_uppercase}234567'[
            1 + (('0x' || substr(digest, 10 * (i // 8) + 1, 10))::BIGINT >> (35 - 5 * (i % 8))) % 32
        ] FOR i IN range(32)], '') AS payload_digest,
    if(page_id IS DISTINCT FROM response, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', response, NULL) AS refers_to
FROM payloads
"""

RULE_STATISTICS = f"""
WITH {_texts_sql(f"{_TEXT} AS body, regexp_extract_all({_TEXT}, {_NOT_SPACE}) AS words")},
repeats AS (
    SELECT place, start FROM ({_word_windows_sql(8)})
    WHERE len(ahead) = 8 QUALIFY count(*) OVER (PARTITION BY place, ahead) > 1),
repeated AS (
    SELECT place, count(DISTINCT word) AS n
    FROM (SELECT place, unnest(range(start, start + 8)) AS word FROM repeats) GROUP BY place),
lined AS (
    SELECT *, [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_NOT_SPACE})]
        AS lines
    FROM texts)
SELECT doc_id, len(words) AS n_words,
    length(body) - length(regexp_replace(body, {_NOT_SPACE}, '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM lined LEFT JOIN repeated USING (place)
"""

_ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
PLAIN_SECRETS = _span_report_sql(
    {
        "assign": (
            _ASSIGNMENT,
            f"length(regexp_extract(found, $${_ASSIGNMENT}$$, 2)) >= 6",
        ),
        "access": ("AKIA[A-Z0-9]+", "length(found) >= 20"),
        "hex": ("[0-9a-f]+", "length(found) >= 24"),
    }
)

_LUHN_SUM = """list_sum([
    if(nth % 2 = 1, digit::INT, 2 * digit::INT - if(digit > '4', 9, 0))
    FOR digit, nth IN string_split(reverse(digits), '')])"""
CERTAIN_PERSONAL_DATA = _span_report_sql(
    {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "true"),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            "list_max(string_split(found, '.')::DOUBLE[]) <= 255",
        ),
        "card": (
            "[0-9]([ -]?[0-9])+",
            f"len(digits) BETWEEN 12 AND 19 AND {_LUHN_SUM} % 10 = 0",
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", "len(digits) BETWEEN 9 AND 15"),
    }
)

"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

from firmpanel.llm.quality import STOP_WORDS, expand_case_variants

_TOKENIZED_DOCS = r"""
SELECT doc_id, lang, coalesce(text, '') AS text,
       regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
FROM documents
"""

REPEATED_PASSAGES = f"""
WITH docs AS ({_TOKENIZED_DOCS}),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs),
windows AS (
    SELECT *, if(count(*) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
counted AS (SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS repeats FROM windows),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM counted),
runs AS (
    SELECT doc_id, {{'start': min(place), 'end': max(place) + 1}} AS run
    FROM (SELECT *, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS run_id
          FROM judged WHERE gone)
    GROUP BY doc_id, run_id),
totals AS (
    SELECT doc_id, count(*) FILTER (gone) AS n_removed,
           string_agg(word, ' ' ORDER BY place) FILTER (NOT gone) AS kept
    FROM judged GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed,
       sha256(coalesce(kept, '')) AS kept_sha256, coalesce(removed, []) AS removed
FROM docs
LEFT JOIN totals USING (doc_id)
LEFT JOIN (SELECT doc_id, list(run ORDER BY run) AS removed FROM runs GROUP BY 1) USING (doc_id)
"""

QUALITY_VERDICTS = rf"""
WITH docs AS (
    SELECT *, [l FOR l IN string_split(text, chr(10))
               IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM ({_TOKENIZED_DOCS})),
triples AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS run
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs)
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)),
repeats AS (
    SELECT doc_id, count(DISTINCT place + shift) AS n_repeat_words
    FROM (FROM triples QUALIFY count(run) OVER (PARTITION BY doc_id, run) > 1), range(3) AS t(shift)
    GROUP BY doc_id),
counts AS (
    SELECT doc_id, words, lines, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words,
           coalesce(lang IN {tuple(STOP_WORDS)}, strlen(text) <= 1.5 * length(text)) AS has_list
    FROM docs LEFT JOIN repeats USING (doc_id)),
judged AS (
    SELECT *, greatest(n_words, 1) AS per_word, greatest(len(lines), 1) AS per_line, concat_ws(',',
        if(n_words < 50, 'too_short', NULL),
        if(n_repeat_words / per_word > 0.5, 'repeated_phrases', NULL),
        if(word_chars / per_word NOT BETWEEN 3 AND 10, 'word_length', NULL),
        if(n_symbols / per_word > 0.1, 'symbols', NULL),
        if(len([w FOR w IN words IF regexp_matches(w, '\pL')]) / per_word < 0.8,
           'few_letters', NULL),
        if(has_list AND len([w FOR w IN words IF w IN {expand_case_variants(STOP_WORDS)}]) / per_word < 0.02,
           'few_stop_words', NULL),
        if(n_dup_lines / per_line > 0.3, 'repeated_lines', NULL),
        if(len([l FOR l IN lines IF regexp_matches(l, '^\s*[-*•‣◦]\s')]) / per_line > 0.9,
           'bullet_lines', NULL),
        if(len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)\s*$')]) / per_line > 0.3,
           'ellipsis_lines', NULL)) AS failed_rules
    FROM counts)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       failed_rules = '' AS kept, failed_rules
FROM judged
"""

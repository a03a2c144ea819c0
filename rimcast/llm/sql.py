"""Reference DuckDB SQL for parts of the reports, used by the tests to cross-check results."""

BASE_QUALITY_COUNTS = r"""
WITH split AS (
  SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS text,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
         list_filter(string_split(coalesce(text, ''), chr(10)),
                     lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
  FROM (SELECT doc_id, text FROM documents ORDER BY ALL)
), placed AS (
  SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
  SELECT row, place,
         word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS three
  FROM placed WINDOW onward AS (PARTITION BY row ORDER BY place)
), repeated AS (
  SELECT row, count(DISTINCT place + step) AS n
  FROM (FROM windows QUALIFY count(three) OVER (PARTITION BY row, three) > 1), range(3) steps(step)
  GROUP BY row
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeated USING (row)
"""

BASE_LICENCE_POSITIONS = r"""
WITH split AS (
  SELECT doc_id, regexp_extract_all(
           translate(coalesce(text, ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM documents
), named AS (
  SELECT doc_id, len(words) AS n_words, list_filter(
           list_transform(list_zip(words, words[2:], words[3:], words[4:]), lambda w, place: {
             'start': place - 1,
             'label': CASE
               WHEN [w[1], w[2], w[3], w[4]] = ['gnu', 'general', 'public', 'license'] THEN 'gpl'
               WHEN w[1] = 'apache' AND w[2] = 'license' THEN 'apache'
               WHEN w[1] = 'cc' AND w[2] = 'by' THEN 'cc-by'
               WHEN w[1] = 'mit' AND w[2] = 'license' THEN 'mit' END}),
           lambda found: found.label IS NOT NULL) AS places
  FROM split
)
SELECT doc_id, n_words, len(places) AS n_base, places[1].start AS first_word,
       places[-1].start AS last_word,
       coalesce(array_to_string(list_sort(list_distinct([p.label FOR p IN places])), ','), '')
         AS base_labels
FROM named
"""

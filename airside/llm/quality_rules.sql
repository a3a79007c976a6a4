-- Each document's measurements and verdict by the default quality rules.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, doc_id, coalesce(text, '') AS body FROM documents
), parts AS (
    SELECT *,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM texts
), placed AS (
    SELECT serial, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
), passages AS (
    SELECT serial, place, list(word) OVER five_words AS passage
    FROM placed
    WINDOW five_words AS (PARTITION BY serial ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
), repeated AS (
    SELECT serial, place FROM passages WHERE len(passage) = 5 QUALIFY count(*) OVER (PARTITION BY serial, passage) > 1
), covered AS (
    SELECT serial, count(DISTINCT inside) AS n_covered
    FROM (SELECT serial, unnest(range(place, place + 5)) AS inside FROM repeated)
    GROUP BY serial
), stop_words AS (
    -- The commonest function words of English, German, French and Spanish.
    SELECT unnest(string_split(listed, ' ')) AS word
    FROM (VALUES
        ('the of and to a in is that it for was on with as be by are this at from'),
        ('der die und in den von zu das sich mit des auf für ist im nicht dem ein eine als'),
        ('de la le et les en des un du une que est pour par dans avec qui pas sur au'),
        ('de la que el en y los las se del un por con no una su para es al lo')
    ) AS languages (listed)
), stops AS (
    SELECT serial, count(*) AS n_stops FROM placed WHERE lower(word) IN (SELECT word FROM stop_words) GROUP BY serial
), counts AS (
    SELECT doc_id,
        len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]+', '', 'g')) AS word_chars,
        length(regexp_replace(body, '[^#*$%&|<>]+', '', 'g')) AS n_symbols,
        length(regexp_replace(body, '[^\p{L}]+', '', 'g')) AS n_letters,
        length(regexp_replace(body, '[^\p{Lu}]+', '', 'g')) AS n_capitals,
        coalesce(n_stops, 0) AS n_stop_words,
        coalesce(n_covered, 0) AS n_repeat_words,
        len(lines) AS n_lines,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        len([line FOR line IN lines IF regexp_matches(line, '^[\x20\x09-\x0D]*[-*•][\x20\x09-\x0D]')]) AS n_bullets,
        len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[\x20\x09-\x0D]*$')]) AS n_ellipses
    FROM parts LEFT JOIN covered USING (serial) LEFT JOIN stops USING (serial)
), ratios AS (
    SELECT *,
        coalesce(word_chars / nullif(n_words, 0), 0) AS mean_word_length,
        coalesce(n_symbols / nullif(n_words, 0), 0) AS symbol_ratio,
        coalesce(n_stop_words / nullif(n_words, 0), 0) AS stop_word_ratio,
        coalesce(n_repeat_words / nullif(n_words, 0), 0) AS repeat_word_ratio,
        coalesce(n_letters / nullif(word_chars, 0), 0) AS letter_ratio,
        coalesce(n_capitals / nullif(n_letters, 0), 0) AS capital_ratio,
        coalesce(n_dup_lines / nullif(n_lines, 0), 0) AS dup_line_ratio,
        coalesce(n_bullets / nullif(n_lines, 0), 0) AS bullet_line_ratio,
        coalesce(n_ellipses / nullif(n_lines, 0), 0) AS ellipsis_line_ratio
    FROM counts
), judged AS (
    SELECT *, [rule FOR rule IN [
        CASE WHEN n_words < 10 THEN 'too_short' END,
        CASE WHEN 100 * n_repeat_words > 20 * n_words THEN 'repeated_passages' END,
        CASE WHEN mean_word_length NOT BETWEEN 2.5 AND 12 THEN 'odd_word_length' END,
        CASE WHEN symbol_ratio > 0.1 THEN 'many_symbols' END,
        CASE WHEN n_words >= 50 AND stop_word_ratio < 0.04 THEN 'few_stop_words' END,
        CASE WHEN n_words >= 50 AND letter_ratio < 0.6 THEN 'few_letters' END,
        CASE WHEN capital_ratio > 0.4 THEN 'shouting' END,
        CASE WHEN dup_line_ratio > 0.3 THEN 'repeated_lines' END,
        CASE WHEN n_words >= 50 AND bullet_line_ratio > 0.9 THEN 'mostly_bullets' END,
        CASE WHEN n_words >= 50 AND ellipsis_line_ratio > 0.3 THEN 'trailing_ellipses' END
    ] IF rule IS NOT NULL] AS failed_rules
    FROM ratios
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    list_has_any(failed_rules, ['too_short', 'repeated_passages']) AS base_failed,
    len(failed_rules) = 0 AS kept,
    failed_rules, mean_word_length, symbol_ratio, stop_word_ratio, repeat_word_ratio, letter_ratio, capital_ratio,
    dup_line_ratio, bullet_line_ratio, ellipsis_line_ratio
FROM judged

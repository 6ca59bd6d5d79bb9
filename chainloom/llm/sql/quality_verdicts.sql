WITH texts AS (
    SELECT row_number() OVER () AS row_id, doc_id, source, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT row_id, start, string_agg(word, ' ') OVER next_five AS five
    FROM (SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts)
    WINDOW next_five AS (PARTITION BY row_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER next_five = 5
), repeated AS (
    SELECT row_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY row_id, five) > 1
), repeats AS (
    SELECT row_id, count(DISTINCT start + step) AS n FROM repeated, range(5) steps(step) GROUP BY row_id
), judged AS (
    SELECT doc_id, source, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
        base_failed OR 100 * n_symbols > 25 * n_words OR 100 * n_dup_lines > 50 * len(lines) AS failed
    FROM texts LEFT JOIN repeats USING (row_id)
), hosts AS (
    SELECT source, count(*) AS n_docs, count_if(failed) AS n_failed, n_failed / n_docs AS rate
    FROM judged WHERE source IS NOT NULL GROUP BY source
), prior AS (
    SELECT avg(rate) AS mean, avg(1 / n_docs) AS noise,
        var_samp(rate) / nullif(mean * (1 - mean), 0) - noise AS excess,
        CASE WHEN excess > 0 THEN least(greatest((1 - noise) / excess - 1, 2), 1000) ELSE 1000 END AS strength
    FROM hosts
), verdicts AS (
    SELECT source, (n_failed + strength * mean) / (n_docs + strength) AS host_failure_rate,
        rate > mean AND host_failure_rate > 0.5 AS rejected
    FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT failed AND NOT coalesce(rejected, false) AS kept, host_failure_rate
FROM judged LEFT JOIN verdicts USING (source)

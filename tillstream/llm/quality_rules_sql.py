"""Independent DuckDB SQL implementations of the quality verdicts and ablations, used as a reference in tests."""

QUALITY_VERDICTS = r"""
    WITH split AS (
        SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS whole,
               regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
               [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM documents
    ), numbered AS MATERIALIZED (
        FROM split
    ), windows AS (
        SELECT row_no, place, string_agg(word, ' ') OVER five AS phrase, count(*) OVER five AS width
        FROM (SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS place FROM numbered)
        WINDOW five AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    ), repeats AS (
        SELECT row_no, count(DISTINCT place + step) AS covered
        FROM (FROM windows WHERE width = 5 QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1), range(5) t(step)
        GROUP BY row_no
    ), measured AS (
        SELECT doc_id, len(words) AS n_words,
               length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
               len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
               len(lines) - len(list_distinct(lines)) AS n_dup_lines,
               coalesce(covered, 0) AS n_repeat_words,
               [n_words < 10,
                100 * n_repeat_words > 20 * n_words,
                100 * n_symbols > 25 * n_words,
                n_dup_lines > 1 AND 100 * n_dup_lines > 30 * len(lines),
                word_chars < 2 * n_words OR word_chars > 20 * n_words,
                100 * len(regexp_extract_all(whole, '\p{Lu}{2,}')) > 60 * n_words,
                100 * len(regexp_extract_all(whole, '[0-9]')) > 60 * word_chars] AS fails
        FROM numbered LEFT JOIN repeats USING (row_no)
    )
    SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
           fails[1] OR fails[2] AS base_failed,
           NOT list_bool_or(fails) AS kept,
           coalesce(list_sum([1 << bit FOR bit IN range(7) IF fails[bit + 1]]), 0)::BIGINT AS failure_bits,
           coalesce(array_to_string(list_where(['too_short', 'repetitive', 'symbol_heavy', 'duplicate_lines',
               'odd_word_length', 'shouting', 'digit_heavy'], fails), ','), '') AS failed_rules
    FROM measured
"""

RULE_ABLATIONS = f"""
    WITH policies(policy_version, rules) AS (
        VALUES (1, ['too_short', 'repetitive']),
               (2, ['too_short', 'repetitive', 'symbol_heavy', 'duplicate_lines', 'odd_word_length', 'shouting',
                    'digit_heavy'])
    ), judged AS (
        SELECT policy_version, rules, unnest(rules) AS rule, n_words,
               list_intersect(string_split(failed_rules, ','), rules) AS failed
        FROM ({QUALITY_VERDICTS}), policies
    ), effects AS (
        SELECT policy_version, rule,
               count(*) FILTER (failed = []) AS kept_docs,
               count(*) FILTER (rule IN failed) AS failing_docs,
               count(*) FILTER (failed = [rule]) AS regained_docs,
               coalesce(sum(n_words) FILTER (failed = [rule]), 0)::BIGINT AS regained_words,
               rules, list(DISTINCT failed) FILTER (rule IN failed) AS patterns
        FROM judged GROUP BY policy_version, rule, rules
    )
    SELECT * EXCLUDE (rules, patterns), coalesce(array_to_string(
        [other FOR other IN rules IF other <> rule AND list_bool_and([list_contains(p, other) FOR p IN patterns])], ','
    ), '') AS always_with
    FROM effects
"""

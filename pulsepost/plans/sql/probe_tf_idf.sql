, probe AS (
    SELECT probe_id, regexp_replace(lower(regexp_replace(regexp_replace(regexp_replace(text, 'http\S+', '', 'g'), '@\w+', '', 'g'), '[^a-zA-Z\s]', '', 'g')), '\s+$', '') AS t
    FROM probe_texts WHERE text IS NOT NULL
), ptok AS (
    SELECT probe_id, CASE WHEN t = '' THEN []::VARCHAR[] ELSE string_split_regex(t, '\s') END AS words FROM probe
), pterm AS (
    SELECT probe_id, unnest(list_filter(words, lambda x: NOT list_contains({stop_words}, lower(x)))) AS term FROM ptok
)
SELECT probe_id, term, count(*) AS tf, count(*) * idf.idf AS weight
FROM pterm JOIN idf USING (term) GROUP BY probe_id, term, idf.idf

-- Shared prefix: cleaned corpus rows tokenised (lower-case, split at each
-- whitespace character, trailing empty tokens dropped, whitespace-only text
-- gives no tokens) and stripped of the stop words in {stop_words}.
WITH labelled AS (
    SELECT ids, CASE WHEN target = 0 THEN 0 ELSE 1 END AS label,
           regexp_replace(regexp_replace(regexp_replace(text, 'http\S+', '', 'g'), '@\w+', '', 'g'), '[^a-zA-Z\s]', '', 'g') AS text_clean
    FROM sentiment_corpus
), clean AS (
    SELECT ids, label, text_clean, regexp_replace(lower(text_clean), '\s+$', '') AS t FROM labelled WHERE text_clean <> ''
), tok AS (
    SELECT ids, label, CASE WHEN t = '' THEN []::VARCHAR[] ELSE string_split_regex(t, '\s') END AS words FROM clean
), filt AS (
    SELECT ids, label, words,
           list_filter(words, lambda x: NOT list_contains({stop_words}, lower(x))) AS filtered_words
    FROM tok
), doc AS (
    SELECT row_number() OVER () AS doc_id, filtered_words FROM filt
), counts AS (
    SELECT term, count(*) AS term_count FROM (SELECT unnest(filtered_words) AS term FROM filt) GROUP BY 1
), vocab AS (
    SELECT term, term_count, CAST(row_number() OVER (ORDER BY term_count DESC, term COLLATE "binary") - 1 AS INTEGER) AS term_index
    FROM counts ORDER BY term_count DESC, term COLLATE "binary" LIMIT 10000
), df AS (
    SELECT term, count(DISTINCT doc_id) AS doc_freq FROM (SELECT doc_id, unnest(filtered_words) AS term FROM doc) GROUP BY 1
), idf AS (
    SELECT v.term, coalesce(df.doc_freq, 0) AS doc_freq,
           ln(((SELECT count(*) FROM filt) + 1.0) / (coalesce(df.doc_freq, 0) + 1.0)) AS idf
    FROM vocab v LEFT JOIN df USING (term)
)

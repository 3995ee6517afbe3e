-- Shared prefix: corpus rows labelled, cleaned (links, mentions, non-letters
-- deleted in that order) and the two repeatable hashes of the post id.
WITH labelled AS (
    SELECT *, CASE WHEN target = 0 THEN 0 ELSE 1 END AS label,
           regexp_replace(regexp_replace(regexp_replace(text, 'http\S+', '', 'g'), '@\w+', '', 'g'), '[^a-zA-Z\s]', '', 'g') AS text_clean
    FROM sentiment_corpus
), clean AS (
    SELECT ids, label, text_clean FROM labelled WHERE text_clean <> ''
), hashed AS (
    SELECT *,
           CAST('0x' || substr(md5('42:sample:' || CAST(ids AS VARCHAR)), 1, 8) AS UBIGINT) / 4294967296.0 AS u_sample,
           CAST('0x' || substr(md5('42:split:' || CAST(ids AS VARCHAR)), 1, 8) AS UBIGINT) / 4294967296.0 AS u_split
    FROM clean
)

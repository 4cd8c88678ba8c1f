-- Per annotator: labels given and the share matching the comment's majority label.
WITH norm AS (
  SELECT annotator_id, platform, comment_id, lower(trim(label, ' ')) AS label FROM comment_labels),
majority AS (
  SELECT platform, comment_id, label AS human_label FROM (
    SELECT platform, comment_id, label,
           row_number() OVER (PARTITION BY platform, comment_id
                              ORDER BY count(*) DESC, (label = 'neutral') DESC, label) AS rn
    FROM norm GROUP BY platform, comment_id, label)
  WHERE rn = 1),
per AS (
  SELECT n.annotator_id, CAST(count(*) AS BIGINT) AS labels,
         CAST(count(*) FILTER (WHERE n.label = m.human_label) AS BIGINT) AS agreeing
  FROM norm n JOIN majority m USING (platform, comment_id) GROUP BY n.annotator_id)
SELECT p.annotator_id, a.handle, a.native_lang, p.labels, p.agreeing, p.agreeing / CAST(p.labels AS DOUBLE) AS agreement
FROM per p LEFT JOIN annotators a USING (annotator_id)

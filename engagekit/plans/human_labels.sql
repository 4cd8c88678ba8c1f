-- Majority human label per comment, ties to neutral when tied, else the first alphabetically.
SELECT md5(platform || '-' || coalesce(comment_id, '__null__')) AS comment_key, label AS human_label FROM (
  SELECT platform, comment_id, label,
         row_number() OVER (PARTITION BY platform, comment_id
                            ORDER BY count(*) DESC, (label = 'neutral') DESC, label) AS rn
  FROM (SELECT platform, comment_id, lower(trim(label, ' ')) AS label FROM comment_labels)
  GROUP BY platform, comment_id, label)
WHERE rn = 1

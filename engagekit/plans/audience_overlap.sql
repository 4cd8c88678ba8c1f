-- uses: fct_social_comments, fct_social_posts
-- Per account, the ten others with the greatest share of common commenters.
WITH audience AS (
  SELECT DISTINCT p.author_user_key AS account, c.commenter_user_key AS person
  FROM fct_social_comments c JOIN fct_social_posts p USING (post_key)
  WHERE c.commenter_id IS NOT NULL AND c.commenter_user_key <> p.author_user_key),
sizes AS (SELECT account, count(*) AS n FROM audience GROUP BY account),
pairs AS (
  SELECT a.account, b.account AS other, count(*) AS shared
  FROM audience a JOIN audience b ON a.person = b.person AND a.account <> b.account GROUP BY ALL),
rated AS (
  SELECT account, other, s.n AS audience, o.n AS other_audience, shared, shared / (s.n + o.n - shared) AS overlap
  FROM pairs JOIN sizes s USING (account) JOIN sizes o ON o.account = pairs.other)
SELECT account AS author_user_key,
       CAST(row_number() OVER (PARTITION BY account ORDER BY overlap DESC, shared DESC, other) AS INTEGER) AS rank,
       other AS other_user_key, audience, other_audience, shared, overlap
FROM rated QUALIFY rank <= 10

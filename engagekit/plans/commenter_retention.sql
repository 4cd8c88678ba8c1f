-- uses: fct_social_comments, fct_social_posts
-- Per account and month of a commenter's first comment, who of them commented in each month since.
WITH active AS (
  SELECT DISTINCT p.author_user_key, c.commenter_user_key, CAST(date_trunc('month', c.created_at) AS DATE) AS month
  FROM fct_social_comments c JOIN fct_social_posts p USING (post_key)
  WHERE c.commenter_id IS NOT NULL AND c.created_at IS NOT NULL AND c.commenter_user_key <> p.author_user_key),
cohorts AS (
  SELECT *, min(month) OVER (PARTITION BY author_user_key, commenter_user_key) AS cohort_month FROM active),
sizes AS (
  SELECT author_user_key, cohort_month, count(DISTINCT commenter_user_key) AS cohort_size FROM cohorts GROUP BY ALL)
SELECT author_user_key, cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later,
       any_value(cohort_size) AS cohort_size, count(*) AS commenters, count(*) / any_value(cohort_size) AS retention
FROM cohorts JOIN sizes USING (author_user_key, cohort_month) GROUP BY author_user_key, cohort_month, months_later

-- uses: fct_social_posts, dim_date, dim_users
-- Posts joined to their calendar day and their author.
SELECT p.post_key, d.date_day, p.platform, u.username, u.author_followers, p.native_post_id, p.post_url,
       p.post_description, p.cover_image_url, p.view_count, p.like_count, p.comment_count, p.share_count
FROM fct_social_posts p
JOIN dim_date d ON d.date_day = p.created_date_key
JOIN dim_users u ON u.user_key = p.author_user_key

-- Latest scored load time per platform in the score cache.
SELECT platform, max(ingested_at) AS mark_at FROM score_cache GROUP BY platform

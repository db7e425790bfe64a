"""DuckDB SQL equivalent of the deterministic part of the simulation."""

PROPENSITY_SCORES = """
WITH effects AS (
    SELECT user_id,
           CASE channel WHEN 'organic' THEN 0 WHEN 'paid_search' THEN -0.015
                        WHEN 'social_ads' THEN -0.025 WHEN 'referral' THEN 0.035
                        WHEN 'email' THEN 0.020 END AS c,
           CASE platform WHEN 'web' THEN 0 WHEN 'ios' THEN 0.018
                         WHEN 'android' THEN -0.006 END AS f,
           if(ab_group = 'test', 0.028, 0) AS t
    FROM app_users
), scored AS (
    SELECT user_id,
           least(greatest(0.72 + c + f, 0.40), 0.92)::DOUBLE AS p_onboarding,
           least(greatest(0.47 + 0.8 * c + f + 0.4 * t, 0.25), 0.75)::DOUBLE AS p_payment_method,
           least(greatest(0.31 + 1.1 * c + f + t, 0.12), 0.62)::DOUBLE AS p_purchase
    FROM effects
    WHERE c + f NOTNULL
)
SELECT user_id, p_onboarding, p_payment_method, p_purchase
FROM app_users LEFT JOIN scored USING (user_id)
"""

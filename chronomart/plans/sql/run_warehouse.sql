-- A whole run ends in the revenue report.
-- uses: rpt_revenue_by_tier_and_category
SELECT * FROM rpt_revenue_by_tier_and_category

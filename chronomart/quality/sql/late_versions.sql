-- Each version against those stored before it. A hundredth of an hour has 36,000,000 microseconds.
-- uses: stored_versions
SELECT v.entity, v.hub_hk, v.load_date, v.inserted_at, max(s.load_date) AS newest_load_date,
       max(s.load_date) FILTER (s.load_date < v.load_date) AS cut_load_date,
       ((epoch_us(newest_load_date) - epoch_us(v.load_date) + 18000000) // 36000000 * 0.01)::DECIMAL(18, 2)
           AS hours_behind
FROM stored_versions v
JOIN stored_versions s ON s.entity = v.entity AND s.hub_hk = v.hub_hk AND s.inserted_at < v.inserted_at
GROUP BY v.entity, v.hub_hk, v.load_date, v.inserted_at
HAVING max(s.load_date) > v.load_date

-- The timeline's durations by status and state; the mean is taken in whole hundredths.
-- uses: fact_order_status_timeline
SELECT status, status_state, count(DISTINCT order_id) AS order_count,
       (((sum(duration_hours) * 200)::HUGEINT + sign(sum(duration_hours)) * count(*)) // (2 * count(*)) * 0.01)
           ::DECIMAL(18, 2) AS avg_hours_in_status,
       min(duration_hours) AS min_hours, max(duration_hours) AS max_hours,
       if(status_state = 'in_progress', count(*), 0) AS currently_in_progress,
       if(status_state = 'final', count(*), 0) AS reached_final,
       if(status_state = 'completed', count(*), 0) AS transitioned_out
FROM fact_order_status_timeline
WHERE duration_hours IS NOT NULL
GROUP BY status, status_state

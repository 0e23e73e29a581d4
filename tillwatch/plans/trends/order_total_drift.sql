WITH totals AS (
    SELECT date_trunc('week', folder_date)::DATE AS week_start, total
    FROM order_history
    WHERE total IS NOT NULL
),
baseline AS (SELECT total FROM totals WHERE week_start = (SELECT min(week_start) FROM totals)),
cuts AS (
    SELECT [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS points
    FROM (SELECT list(total ORDER BY total) AS sorted FROM baseline)
),
both_weeks AS (
    SELECT *, len([cut FOR cut IN points IF cut < total]) AS bin
    FROM cuts, (
        SELECT week_start, total, 1 AS own, 0 AS base FROM totals
        UNION ALL SELECT week_start, total, 0, 1 FROM (SELECT DISTINCT week_start FROM totals), baseline
    )
),
shares AS (
    SELECT week_start, sum(own)::BIGINT AS row_count,
           (sum(own * (bin = k)::INTEGER) + 0.5e0) / (sum(own) + 5) AS own_share,
           (sum(base * (bin = k)::INTEGER) + 0.5e0) / (sum(base) + 5) AS base_share
    FROM both_weeks, range(10) AS bins (k)
    GROUP BY week_start, k
),
gaps AS (
    SELECT week_start, abs(sum(own) OVER up_to / sum(own) OVER whole
                           - sum(base) OVER up_to / sum(base) OVER whole) AS gap
    FROM both_weeks
    WINDOW whole AS (PARTITION BY week_start), up_to AS (PARTITION BY week_start ORDER BY total)
)
SELECT week_start, row_count,
       sum((own_share - base_share) * ln(own_share / base_share)) AS stability_index,
       (SELECT max(gap) FROM gaps WHERE gaps.week_start = shares.week_start) AS max_cdf_gap
FROM shares
GROUP BY week_start, row_count

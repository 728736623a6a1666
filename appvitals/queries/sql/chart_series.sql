WITH points AS (
    SELECT true AS weekly, *
    FROM (SELECT event_date, COLUMNS(* EXCLUDE (event_date))::DOUBLE FROM (${feed_kpis_week}))
        UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (event_date))))
    UNION ALL
    SELECT false, *
    FROM (SELECT event_date, COLUMNS(* EXCLUDE (event_date))::DOUBLE FROM (${app_week_overview}))
        UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (event_date))))
)
SELECT DISTINCT chart, panel, metric, event_date, value
FROM chart_panels JOIN points USING (metric) WHERE weekly = (chart = 'feed_week')

SELECT * EXCLUDE (point_no)
FROM ${segment_trend}
QUALIFY month_year = max(month_year) OVER ()

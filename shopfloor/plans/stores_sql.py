"""Reference SQL (DuckDB dialect) for the store queries, over views named after the raw
tables. Tests run these in DuckDB and compare them with the Spark results."""

# Sales left-joined to the store profile and the week's conditions (without their IsHoliday).
ENRICH_STORE_SALES_SQL = """
SELECT s.Store, s.Dept, s.Date, s.Weekly_Sales, s.IsHoliday, p.Type, p.Size, c.Temperature, c.Fuel_Price,
       c.MarkDown1, c.MarkDown2, c.MarkDown3, c.MarkDown4, c.MarkDown5, c.CPI, c.Unemployment
FROM weekly_dept_sales s
LEFT JOIN store_profiles p ON s.Store = p.Store
LEFT JOIN store_conditions c ON s.Store = c.Store AND s.Date = c.Date
"""

# The joined rows with NaN read as NULL.
ENRICHED_NO_NAN_SQL = f"""
SELECT Store, Dept, Date, (CASE WHEN isnan(Weekly_Sales) THEN NULL ELSE Weekly_Sales END) AS Weekly_Sales, IsHoliday, Type, Size,
       (CASE WHEN isnan(Temperature) THEN NULL ELSE Temperature END) AS Temperature, (CASE WHEN isnan(Fuel_Price) THEN NULL ELSE Fuel_Price END) AS Fuel_Price,
       (CASE WHEN isnan(MarkDown1) THEN NULL ELSE MarkDown1 END) AS MarkDown1, (CASE WHEN isnan(MarkDown2) THEN NULL ELSE MarkDown2 END) AS MarkDown2, (CASE WHEN isnan(MarkDown3) THEN NULL ELSE MarkDown3 END) AS MarkDown3,
       (CASE WHEN isnan(MarkDown4) THEN NULL ELSE MarkDown4 END) AS MarkDown4, (CASE WHEN isnan(MarkDown5) THEN NULL ELSE MarkDown5 END) AS MarkDown5,
       (CASE WHEN isnan(CPI) THEN NULL ELSE CPI END) AS CPI, (CASE WHEN isnan(Unemployment) THEN NULL ELSE Unemployment END) AS Unemployment
FROM ({ENRICH_STORE_SALES_SQL})
"""

# Positive sales, CPI and unemployment carried forward per store over dates.
STORE_FORWARD_FILL_FULL_SQL = f"""
SELECT * EXCLUDE (CPI, Unemployment),
       last_value(CPI IGNORE NULLS) OVER w AS CPI,
       last_value(Unemployment IGNORE NULLS) OVER w AS Unemployment
FROM ({ENRICHED_NO_NAN_SQL}) WHERE Weekly_Sales > 0
WINDOW w AS (PARTITION BY Store ORDER BY Date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

STORE_FORWARD_FILL_SQL = f"""
SELECT Store, Dept, Date, Weekly_Sales, CPI, Unemployment FROM ({STORE_FORWARD_FILL_FULL_SQL})
"""

CLEAN_STORE_SALES_SQL = f"""
SELECT Store, Dept, Date, Weekly_Sales, IsHoliday, Type, Size, Temperature, Fuel_Price,
       coalesce(MarkDown1, 0) AS MarkDown1, coalesce(MarkDown2, 0) AS MarkDown2, coalesce(MarkDown3, 0) AS MarkDown3,
       coalesce(MarkDown4, 0) AS MarkDown4, coalesce(MarkDown5, 0) AS MarkDown5, CPI, Unemployment
FROM ({STORE_FORWARD_FILL_FULL_SQL})
WHERE CPI IS NOT NULL AND Unemployment IS NOT NULL
"""

STORE_CLEANING_AUDIT_SQL = f"""
SELECT (SELECT count(*) FROM ({ENRICH_STORE_SALES_SQL})) AS rows_before,
       (SELECT count(*) FROM ({CLEAN_STORE_SALES_SQL})) AS rows_after,
       (SELECT count(*) FROM ({ENRICH_STORE_SALES_SQL})) - (SELECT count(*) FROM ({CLEAN_STORE_SALES_SQL})) AS rows_dropped
"""

DEPT_SALES_THRESHOLD_SQL = f"""
SELECT Dept, count(*) AS rows, quantile_cont(Weekly_Sales, 0.75) AS q75
FROM ({CLEAN_STORE_SALES_SQL}) GROUP BY Dept
"""

STORE_WEEK_FEATURES_SQL = f"""
WITH c AS ({CLEAN_STORE_SALES_SQL}),
q AS (SELECT Dept, quantile_cont(Weekly_Sales, 0.75) AS q75 FROM c GROUP BY Dept)
SELECT c.*, CAST(month(Date) AS INTEGER) AS "Month", CAST(weekofyear(Date) AS INTEGER) AS WeekOfYear,
       MarkDown1 + MarkDown2 + MarkDown3 + MarkDown4 + MarkDown5 AS TotalMarkDown,
       CASE WHEN MarkDown1 + MarkDown2 + MarkDown3 + MarkDown4 + MarkDown5 > 0 THEN 1 ELSE 0 END AS HasPromotion,
       CASE WHEN Weekly_Sales >= q.q75 THEN 1 ELSE 0 END AS HighSales
FROM c LEFT JOIN q USING (Dept)
"""

STORE_CLASS_BALANCE_SQL = f"""
WITH f AS ({STORE_WEEK_FEATURES_SQL})
SELECT HighSales, count(*) AS rows, round_even(count(*) / (SELECT count(*) FROM f), 3) AS share
FROM f GROUP BY HighSales
"""

STORE_TYPE_ONE_HOT_SQL = """
SELECT Store, Type, CASE WHEN Type = 'B' THEN 1 ELSE 0 END AS Type_B,
       CASE WHEN Type = 'C' THEN 1 ELSE 0 END AS Type_C
FROM store_profiles
"""

STORE_MODEL_INPUT_SQL = f"""
SELECT Store, Dept, Date, Size, Temperature, Fuel_Price, CPI, Unemployment, TotalMarkDown, HasPromotion,
       "Month", WeekOfYear, CAST(IsHoliday AS INTEGER) AS IsHoliday,
       CASE WHEN Type = 'B' THEN 1 ELSE 0 END AS Type_B, CASE WHEN Type = 'C' THEN 1 ELSE 0 END AS Type_C,
       HighSales
FROM ({STORE_WEEK_FEATURES_SQL})
WHERE Size IS NOT NULL AND Temperature IS NOT NULL AND Fuel_Price IS NOT NULL
"""

PREVIEW_STORE_FEATURES_SQL = f"""
SELECT * FROM ({STORE_WEEK_FEATURES_SQL}) ORDER BY Store, Date, Dept, Weekly_Sales LIMIT 5
"""

HIGH_SALES_BY_STORE_TYPE_SQL = f"""
SELECT Type, count(*) AS rows, count(DISTINCT Store) AS stores, avg(HighSales) AS high_sales_rate,
       avg(Weekly_Sales) AS mean_sales
FROM ({STORE_WEEK_FEATURES_SQL}) GROUP BY Type
"""

HOLIDAY_SALES_LIFT_SQL = f"""
SELECT Dept, count(*) FILTER (WHERE IsHoliday) AS holiday_rows, count(*) FILTER (WHERE NOT IsHoliday) AS other_rows,
       avg(Weekly_Sales) FILTER (WHERE IsHoliday) AS holiday_mean,
       avg(Weekly_Sales) FILTER (WHERE NOT IsHoliday) AS other_mean,
       avg(Weekly_Sales) FILTER (WHERE IsHoliday) / avg(Weekly_Sales) FILTER (WHERE NOT IsHoliday) AS lift
FROM ({STORE_WEEK_FEATURES_SQL}) GROUP BY Dept
"""

PROMOTION_SALES_EFFECT_SQL = f"""
SELECT Type, HasPromotion, count(*) AS rows, avg(Weekly_Sales) AS mean_sales, avg(HighSales) AS high_sales_rate,
       avg(TotalMarkDown) AS mean_markdown
FROM ({STORE_WEEK_FEATURES_SQL}) GROUP BY Type, HasPromotion
"""

# Mean sales per ISO week next to the same week of the ISO year before.
STORE_DEPT_WEEKLY_TREND_SQL = f"""
WITH w AS (SELECT Store, Dept, isoyear(Date) AS iso_year, weekofyear(Date) AS iso_week, avg(Weekly_Sales) AS sales
           FROM ({CLEAN_STORE_SALES_SQL}) GROUP BY ALL)
SELECT w.*, p.sales AS prior_sales, w.sales - p.sales AS change, w.sales / p.sales AS ratio
FROM w LEFT JOIN w p ON w.Store = p.Store AND w.Dept = p.Dept AND w.iso_week = p.iso_week AND w.iso_year = p.iso_year + 1
"""

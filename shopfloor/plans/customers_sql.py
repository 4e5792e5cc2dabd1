"""Reference SQL (DuckDB dialect) for the customer queries, over views named after the raw
tables. Tests run these in DuckDB and compare them with the Spark results."""

# Clean purchase lines: no upper-case C invoice, a real customer, positive quantity and price.
CLEAN_LINES_SQL = """
SELECT line_no, Sheet, Invoice, StockCode, Description, Quantity, InvoiceDate, Price,
       CAST(trunc(CustomerID) AS BIGINT) AS CustomerID, Country,
       CAST(Quantity AS DOUBLE) * Price AS LineTotal
FROM invoice_lines
WHERE NOT coalesce(starts_with(Invoice, 'C'), false)
  AND CustomerID IS NOT NULL AND NOT isnan(CustomerID)
  AND Quantity > 0 AND Price > 0 AND NOT isnan(Price)
"""

CLEAN_TRANSACTIONS_SQL = CLEAN_LINES_SQL

REJECTED_LINES_SQL = """
SELECT * FROM (
  SELECT line_no, Invoice, CustomerID, Quantity, Price,
         CASE WHEN coalesce(starts_with(Invoice, 'C'), false) THEN 'cancellation'
              WHEN CustomerID IS NULL OR isnan(CustomerID) THEN 'no_customer'
              WHEN NOT coalesce(Quantity > 0, false) THEN 'quantity'
              WHEN NOT coalesce(Price > 0 AND NOT isnan(Price), false) THEN 'price' END AS reason
  FROM invoice_lines) t
WHERE reason IS NOT NULL
"""

TRANSACTION_CLEANING_AUDIT_SQL = f"""
SELECT (SELECT count(*) FROM invoice_lines) AS rows_before,
       (SELECT count(*) FROM ({CLEAN_LINES_SQL})) AS rows_after,
       (SELECT count(*) FROM invoice_lines) - (SELECT count(*) FROM ({CLEAN_LINES_SQL})) AS rows_dropped
"""

RFM_SNAPSHOT_SQL = f"""
SELECT count(*) AS clean_lines, max(InvoiceDate) AS latest_purchase,
       max(InvoiceDate) + INTERVAL 1 DAY AS snapshot
FROM ({CLEAN_LINES_SQL})
"""

# Per-customer roll-up; Recency counts elapsed 24-hour periods, spend is summed exactly.
CUSTOMER_ROLLUP_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL}),
snap AS (SELECT max(InvoiceDate) + INTERVAL 1 DAY AS s FROM clean)
SELECT CustomerID,
       count(*) AS lines,
       max(InvoiceDate) AS last_purchase,
       (epoch_us((SELECT s FROM snap)) - epoch_us(max(InvoiceDate))) // 86400000000 AS Recency,
       count(DISTINCT Invoice) AS Frequency,
       CAST(sum(CAST(LineTotal AS DECIMAL(38, 18))) AS DOUBLE) AS Monetary,
       count(DISTINCT StockCode) AS DistinctProducts,
       min(line_no) FILTER (WHERE Country IS NOT NULL) AS first_line,
       arg_min(Country, line_no) FILTER (WHERE Country IS NOT NULL) AS Country
FROM clean GROUP BY CustomerID
"""

CUSTOMER_RECENCY_SQL = f"SELECT CustomerID, last_purchase, Recency FROM ({CUSTOMER_ROLLUP_SQL})"

CUSTOMER_DISTINCT_COUNTS_SQL = f"SELECT CustomerID, lines, Frequency, DistinctProducts FROM ({CUSTOMER_ROLLUP_SQL})"

CUSTOMER_FIRST_COUNTRY_SQL = f"SELECT CustomerID, first_line, Country FROM ({CUSTOMER_ROLLUP_SQL})"

CUSTOMER_RFM_SQL = f"""
WITH r AS ({CUSTOMER_ROLLUP_SQL})
SELECT CustomerID, Recency, Frequency, Monetary, DistinctProducts, Country,
       CAST(Monetary >= (SELECT quantile_cont(Monetary, 0.75) FROM r) AS INTEGER) AS HighValue
FROM r
"""

SPEND_THRESHOLD_SQL = f"""
SELECT count(*) AS customers, quantile_cont(Monetary, 0.75) AS threshold FROM ({CUSTOMER_RFM_SQL})
"""

CUSTOMER_CLASS_BALANCE_SQL = f"""
WITH r AS ({CUSTOMER_RFM_SQL})
SELECT HighValue, count(*) AS rows, round_even(count(*) / (SELECT count(*) FROM r), 3) AS share
FROM r GROUP BY HighValue
"""

RFM_SUMMARY_SQL = f"""
WITH r AS ({CUSTOMER_RFM_SQL}),
l AS (UNPIVOT (SELECT CAST(Recency AS DOUBLE) AS Recency, CAST(Frequency AS DOUBLE) AS Frequency, Monetary FROM r)
      ON Recency, Frequency, Monetary INTO NAME col VALUE v),
s AS (SELECT col, CAST(count(v) AS DOUBLE) AS "count", avg(v) AS mean, stddev_samp(v) AS std, min(v) AS "min",
             quantile_cont(v, 0.25) AS "25%", quantile_cont(v, 0.5) AS "50%", quantile_cont(v, 0.75) AS "75%",
             max(v) AS "max" FROM l GROUP BY col),
t AS (UNPIVOT s ON "count", mean, std, "min", "25%", "50%", "75%", "max" INTO NAME statistic VALUE x)
SELECT statistic,
       max(x) FILTER (WHERE col = 'Recency') AS Recency,
       max(x) FILTER (WHERE col = 'Frequency') AS Frequency,
       max(x) FILTER (WHERE col = 'Monetary') AS Monetary
FROM t GROUP BY statistic
"""

CUSTOMER_NET_SPEND_SQL = f"""
WITH r AS ({CUSTOMER_RFM_SQL}),
refunds AS (
  SELECT CAST(CustomerID AS BIGINT) AS CustomerID, sum(CAST(-Quantity * Price AS DECIMAL(38, 10))) AS refund
  FROM invoice_lines
  WHERE Invoice LIKE 'C%' AND Quantity < 0 AND Price > 0 AND CustomerID IS NOT NULL AND NOT isnan(CustomerID)
  GROUP BY ALL
),
net AS (
  SELECT CustomerID, Monetary AS Purchases, CAST(coalesce(refund, 0) AS DOUBLE) AS Refunds,
         Monetary - CAST(coalesce(refund, 0) AS DOUBLE) AS Net, HighValue
  FROM r LEFT JOIN refunds USING (CustomerID)
)
SELECT CustomerID, Purchases, Refunds, Net, HighValue,
       CAST(Net >= (SELECT quantile_cont(Net, 0.75) FROM net) AS INTEGER) AS NetHighValue
FROM net
"""

CUSTOMER_MODEL_INPUT_SQL = f"""
SELECT CustomerID, Recency, Frequency, DistinctProducts,
       CASE WHEN Country = 'United Kingdom' THEN 1 ELSE 0 END AS IsUK, HighValue
FROM ({CUSTOMER_RFM_SQL})
"""

PREVIEW_INVOICE_LINES_SQL = "SELECT * FROM invoice_lines ORDER BY line_no LIMIT 5"

REPEATED_INVOICE_LINES_SQL = """
SELECT min(line_no) AS first_line, count(*) AS copies, Invoice, StockCode, Quantity, InvoiceDate
FROM invoice_lines
GROUP BY Sheet, Invoice, StockCode, Description, Quantity, InvoiceDate, Price, CustomerID, Country
HAVING count(*) > 1
"""

RFM_BY_COUNTRY_SQL = f"""
SELECT Country, count(*) AS customers, CAST(sum(HighValue) AS BIGINT) AS high_value,
       sum(Monetary) AS monetary, avg(Frequency) AS mean_frequency
FROM ({CUSTOMER_RFM_SQL}) GROUP BY Country
"""

HIGH_VALUE_BY_FREQUENCY_SQL = f"""
SELECT Frequency, count(*) AS customers, avg(HighValue) AS high_value_rate,
       avg(Recency) AS mean_recency, avg(DistinctProducts) AS mean_distinct_products
FROM ({CUSTOMER_RFM_SQL}) GROUP BY Frequency
"""

BASELINE_SCORES_SQL = f"""
SELECT CustomerID, HighValue AS label, Frequency / (Frequency + 1.0) AS score,
       CASE WHEN Frequency / (Frequency + 1.0) > 0.5 THEN 1 ELSE 0 END AS prediction
FROM ({CUSTOMER_MODEL_INPUT_SQL})
"""

CONFUSION_MATRIX_SQL = f"""
WITH s AS ({BASELINE_SCORES_SQL}),
cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(label, prediction))
SELECT c.label, c.prediction, count(s.CustomerID) AS n
FROM cells c LEFT JOIN s ON s.label = c.label AND s.prediction = c.prediction
GROUP BY c.label, c.prediction
"""

ROC_AUC_EXACT_SQL = f"""
WITH s AS ({BASELINE_SCORES_SQL}),
g AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM s GROUP BY score),
c AS (SELECT score, pos, neg,
             coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
      FROM g)
SELECT CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
            ELSE sum(pos * (neg_below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS roc_auc
FROM c
"""

EVALUATION_REPORT_SQL = f"""
WITH s AS ({BASELINE_SCORES_SQL}),
m AS (SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
             count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
             count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
             count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn FROM s)
SELECT 'customers' AS dataset, 'frequency baseline' AS model,
       round_even((tp + tn) / (tp + tn + fp + fn), 4) AS accuracy,
       round_even(CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END, 4) AS precision,
       round_even(CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END, 4) AS recall,
       round_even(CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END, 4) AS f1,
       round_even((SELECT roc_auc FROM ({ROC_AUC_EXACT_SQL})), 4) AS roc_auc
FROM m
"""

DAILY_REVENUE_SQL = f"""
SELECT CAST(InvoiceDate AS DATE) AS day, sum(LineTotal) AS revenue, count(*) AS lines,
       count(DISTINCT Invoice) AS invoices, count(DISTINCT CustomerID) AS customers
FROM ({CLEAN_LINES_SQL}) GROUP BY 1
"""

# RFM scores 1-4 from exact quartiles (a value on a boundary takes the lower band).
RFM_SEGMENTS_SQL = f"""
WITH r AS ({CUSTOMER_RFM_SQL}),
q AS (SELECT quantile_cont(Recency, 0.25) AS r1, quantile_cont(Recency, 0.5) AS r2, quantile_cont(Recency, 0.75) AS r3,
             quantile_cont(Frequency, 0.25) AS f1, quantile_cont(Frequency, 0.5) AS f2, quantile_cont(Frequency, 0.75) AS f3,
             quantile_cont(Monetary, 0.25) AS m1, quantile_cont(Monetary, 0.5) AS m2, quantile_cont(Monetary, 0.75) AS m3
      FROM r),
s AS (SELECT CustomerID, Recency, Frequency, Monetary,
             5 - CASE WHEN Recency <= r1 THEN 1 WHEN Recency <= r2 THEN 2 WHEN Recency <= r3 THEN 3 ELSE 4 END AS R,
             CASE WHEN Frequency <= f1 THEN 1 WHEN Frequency <= f2 THEN 2 WHEN Frequency <= f3 THEN 3 ELSE 4 END AS F,
             CASE WHEN Monetary <= m1 THEN 1 WHEN Monetary <= m2 THEN 2 WHEN Monetary <= m3 THEN 3 ELSE 4 END AS M
      FROM r, q)
SELECT *, CAST(R AS VARCHAR) || CAST(F AS VARCHAR) || CAST(M AS VARCHAR) AS segment FROM s
"""

# Customers by month of first purchase, for each month up to the last with any purchase.
CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH l AS (SELECT CustomerID, CAST(date_trunc('month', InvoiceDate) AS DATE) AS m, LineTotal FROM ({CLEAN_LINES_SQL})),
f AS (SELECT CustomerID, min(m) AS cohort FROM l GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY 1),
g AS (SELECT cohort, cohort_size, unnest(range(0, 1 + date_diff('month', cohort, (SELECT max(m) FROM l)))) AS months_since FROM s),
a AS (SELECT cohort, date_diff('month', cohort, m) AS months_since, count(DISTINCT CustomerID) AS n, sum(LineTotal) AS spent
      FROM l JOIN f USING (CustomerID) GROUP BY 1, 2)
SELECT cohort, months_since, cohort_size, coalesce(n, 0) AS active_customers,
       coalesce(n, 0) / cohort_size AS retention, coalesce(spent, 0) AS revenue
FROM g LEFT JOIN a USING (cohort, months_since)
"""

# For every product, the ten products that share most invoices with it.
BOUGHT_TOGETHER_SQL = f"""
WITH i AS (SELECT DISTINCT Invoice, StockCode FROM ({CLEAN_LINES_SQL}) WHERE Invoice IS NOT NULL AND StockCode IS NOT NULL),
h AS (SELECT StockCode, count(*) AS held FROM i GROUP BY 1),
p AS (SELECT a.StockCode, b.StockCode AS OtherCode, count(*) AS together
      FROM i a JOIN i b ON a.Invoice = b.Invoice AND a.StockCode <> b.StockCode GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY StockCode ORDER BY together DESC, OtherCode) AS position FROM p)
SELECT r.StockCode, position, OtherCode, together, together / h.held AS share,
       together / h.held / (o.held / (SELECT count(DISTINCT Invoice) FROM i)) AS lift
FROM r JOIN h ON r.StockCode = h.StockCode JOIN h o ON r.OtherCode = o.StockCode
WHERE position <= 10
"""

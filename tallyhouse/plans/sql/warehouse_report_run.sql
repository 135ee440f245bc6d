WITH fact_sales AS (SELECT * FROM wh_fact_sales)
${analytics_report_run}

-- uses: valid_days
WITH loans AS (
  SELECT account_id, CAST(date_trunc('month', date_full) AS DATE) AS granted, duration,
         CAST(payments AS DECIMAL(18, 2)) AS payments
  FROM bank_loan JOIN valid_days USING (date)
  WHERE account_id IS NOT NULL AND payments IS NOT NULL AND duration > 0
), repayments AS (
  SELECT DISTINCT trans_id, account_id, CAST(date_trunc('month', date_full) AS DATE) AS posted,
         CAST(amount AS DECIMAL(18, 2)) AS amount
  FROM bank_trans JOIN valid_days USING (date)
  WHERE upper(trim(k_symbol, ' ')) = 'LOAN' AND upper(trim(type, ' ')) = 'DEBIT' AND amount IS NOT NULL
), months AS (
  SELECT account_id, opened, date_full AS month_start
  FROM (SELECT account_id, min(granted) AS opened FROM loans GROUP BY account_id)
  JOIN valid_days ON day = 1 AND date_full BETWEEN opened AND DATE '1998-12-01'
), totals AS (
  SELECT account_id, month_start,
         (SELECT sum(payments * least(duration, greatest(datediff('month', granted, month_start), 0)))
          FROM loans WHERE loans.account_id = months.account_id) AS due,
         (SELECT coalesce(sum(amount), 0) FROM repayments
          WHERE repayments.account_id = months.account_id AND posted BETWEEN opened AND month_start) AS paid
  FROM months
), spells AS (
  SELECT *, count(*) FILTER (due <= paid) OVER (PARTITION BY account_id ORDER BY month_start) AS spell FROM totals
)
SELECT account_id, month_start, CAST(due AS DOUBLE) AS due_amount, CAST(paid AS DOUBLE) AS paid_amount,
       CAST(greatest(due - paid, 0) AS DOUBLE) AS arrears,
       CAST(count(*) FILTER (due > paid) OVER (PARTITION BY account_id, spell ORDER BY month_start) AS INT)
         AS months_in_arrears
FROM spells

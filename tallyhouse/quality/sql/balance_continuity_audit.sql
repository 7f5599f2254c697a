SELECT trans_id, account_id, previous_trans_id, balance, CAST(expected AS DOUBLE) AS expected_balance
FROM (
  SELECT *, lag(trans_id) OVER booked AS previous_trans_id,
         CAST(lag(balance) OVER booked AS DECIMAL(18, 2))
         + CAST(amount AS DECIMAL(18, 2))
           * CASE upper(trim(type, ' ')) WHEN 'CREDIT' THEN 1 WHEN 'DEBIT' THEN -1 END AS expected
  FROM (SELECT DISTINCT * FROM bank_trans WHERE account_id IS NOT NULL)
  WINDOW booked AS (PARTITION BY account_id ORDER BY trans_id)
)
WHERE expected <> CAST(balance AS DECIMAL(18, 2))

SELECT client_id, birth_number,
       CAST(CASE WHEN birth_number IS NULL OR birth_number BETWEEN 0 AND 9 THEN 0
                 WHEN yy <= 25 THEN 2025 - (2000 + yy)
                 ELSE 2025 - (1900 + yy) END AS INT) AS age
FROM (SELECT *, CAST(left(CAST(birth_number AS VARCHAR), 2) AS INT) AS yy FROM bank_client)

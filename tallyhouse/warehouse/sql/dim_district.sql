SELECT a1 AS district_id, a2 AS region, a3 AS district_name FROM bank_district

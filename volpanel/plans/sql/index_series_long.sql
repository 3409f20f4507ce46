-- Market index history as (date, lower-case series name, value).
SELECT CAST(strptime(date_text, '%m/%d/%Y') AS DATE) AS date,
       lower(split_part(index_name, '_', 1)) AS index_name,
       CAST(close AS DOUBLE) AS value
FROM index_history

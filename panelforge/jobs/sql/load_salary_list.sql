-- The price list with an exact cost in tenths and a priced flag.
SELECT Player, Salary, CAST(round(Salary * 10.0) AS BIGINT) AS cost, coalesce(Salary <> 0, false) AS priced FROM salaries

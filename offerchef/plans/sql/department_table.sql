-- department table: reference result over the input tables.
SELECT department AS value FROM food_departments WHERE opco = 'RS'

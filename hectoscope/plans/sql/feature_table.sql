WITH facts AS (FROM $beer_panel)
SELECT * FROM $with_context

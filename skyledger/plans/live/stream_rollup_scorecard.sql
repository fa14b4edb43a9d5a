-- The subtotals give the same scorecard as the table itself.
-- uses: register_views
SELECT * FROM register_views

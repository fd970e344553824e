-- Stored bills with the default lookup ids.
SELECT * FROM bill_history WHERE id IN (1, 2, 3, 5, 8, 13, 21, 34, 55, 89)

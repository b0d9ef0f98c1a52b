SELECT * FROM employees SEMI JOIN offices USING (office_code)

-- The raw lines that the invoice statements start from. Statements about other lines substitute it.
SELECT * FROM invoice_lines

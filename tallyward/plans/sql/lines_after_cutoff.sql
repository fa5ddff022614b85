SELECT * FROM invoice_lines WHERE booked_at > TIMESTAMP '2012-12-12 00:00:00'

-- uses: invoice_dashboard
-- where source_lines is: lines_after_cutoff
SELECT * FROM invoice_dashboard

-- uses: invoice_dashboard
-- where source_lines is: invoice_changes_merge
SELECT * FROM invoice_dashboard

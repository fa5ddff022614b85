-- The dashboard with each customer's five amounts added up.
-- uses: invoice_dashboard
SELECT *, list_sum([0, consumables, homebuild, other, professional, supplement]) AS revenue
FROM invoice_dashboard

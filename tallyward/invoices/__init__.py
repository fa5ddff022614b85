"""Store invoice processing: bundle allocation, the customer dashboard and downstream reports."""

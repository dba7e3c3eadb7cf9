"""DataFrame-to-DataFrame operators over the case table and the status reports."""

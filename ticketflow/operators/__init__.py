"""DataFrame-to-DataFrame steps of the change-data-capture pipeline and its reports."""

"""End-to-end jobs that apply a catalog of report layouts to workbooks and load the results into a warehouse."""

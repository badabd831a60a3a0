"""Write web pages to WARC 1.1 archives and read archives back into pages."""

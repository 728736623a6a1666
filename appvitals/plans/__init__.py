"""Product metrics and analyses as DataFrame transformations that read logs and do not modify any table."""

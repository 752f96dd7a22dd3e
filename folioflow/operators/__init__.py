"""DataFrame operators of the index feed and its reports."""

"""DataFrame operators on daily sales. Unless stated otherwise, rows are unique by ``id`` and ``date``."""

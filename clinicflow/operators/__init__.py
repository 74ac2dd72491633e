"""Reusable relational building blocks: paging, dimension joins, replays."""

"""Table maintenance: layouts, exports, profiles and statistics."""

SELECT fetch_id, page_start + page_limit - 1 AS last_row, page_start || '-' || last_row AS row_range,
       ceil(total_count / 1000)::BIGINT AS pages_needed
FROM api_pages

-- The columns of derived orders that follow from their lines alone.
SELECT row_number() OVER (ORDER BY file_id, line_no) AS financial_id,
  user_id, session_id, event_time, premium_amount, premium_amount * 9 // 100 AS tax_amount
FROM filed_events WHERE event_type = 'purchase'

-- Reviews scored outside 1 to 5.
SELECT review_id, order_id, review_score,
       review_comment_title AS comment_title, review_comment_message AS comment_message,
       review_creation_date AS created_at, review_answer_timestamp AS answered_at
FROM order_reviews
WHERE review_score < 1 OR review_score > 5

-- All offers, with spending targets from the latest receipts.
-- let offer_average_check = offer_average_check_last_n
SELECT * FROM all_offers

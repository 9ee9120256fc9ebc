-- Receipts on known cards, with the card's owner.
SELECT * FROM receipts JOIN cards USING (customer_card_id)

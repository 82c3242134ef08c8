-- The mailbox that each order is sent to.
SELECT order_id,
       partner_id,
       coalesce(partners.box_id, (SELECT default_box_id FROM edi_settings)) AS box_id,
       partners.box_id IS NULL AS is_default
FROM purchase_orders
LEFT JOIN partners USING (partner_id)
